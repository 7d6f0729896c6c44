"""Risk that spreads over the payment graph from accounts seen in fraud.

An account is as risky as the accounts it deals with, the more so the more payments they
share. That is a random walk over the payments which keeps returning to the accounts in
fraud-labelled ones; an account's risk is how often the walk is there.

Accounts are parted into blocks, and each block keeps its links in arrays. What moves in a
round is one number for each link between two blocks, without names or keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.sources.sinks import checkpointed

#: Share of an account's risk that its payments pass on.
PASSED_ON = 0.85
#: Links of an account that its block holds; those of accounts with more are held on the other side.
LINKS_AT_ONCE = 100_000
#: Payments that one block holds on average.
PAYMENTS_A_BLOCK = 500_000
#: Rows that are parted into blocks at a time.
_ROWS_AT_ONCE = 1 << 20


@dataclass
class Block:
    """Some accounts, in order of their keys, and links between them and accounts of any block."""

    keys: np.ndarray
    leaving: np.ndarray
    seeds: np.ndarray
    #: For each link: its account here, its place among the accounts it leads to, and how many payments it stands for.
    here: np.ndarray
    there: np.ndarray
    payments: np.ndarray
    #: For each block that links lead to: its part of the accounts they lead to.
    partners: dict[int, slice]
    #: For each block whose links lead here: the accounts they lead to.
    asked: dict[int, np.ndarray] = field(default_factory=dict)

    def send(self, risk: np.ndarray, precision: type) -> Iterator[tuple[int, bytes]]:
        """For each linked block: the shares its links ask for, then the sums that links from here bring its accounts."""
        shares = risk / self.leaving
        sums = np.bincount(self.there, self.payments * shares[self.here], max((p.stop for p in self.partners.values()), default=0))
        for other in self.partners.keys() | self.asked.keys():
            sent = np.concatenate([shares[self.asked.get(other, slice(0))], sums[self.partners.get(other, slice(0))]])
            if sent.any():
                yield other, sent.astype(precision).tobytes()

    def receive(self, sent: Iterable[tuple[int, bytes]], precision: type) -> np.ndarray:
        """What all links bring each account."""
        received = np.zeros(len(self.keys))
        shares = np.zeros(max((p.stop for p in self.partners.values()), default=0))
        for other, data in sent:
            numbers = np.frombuffer(data, precision)
            part = self.partners.get(other, slice(0, 0))
            own = part.stop - part.start
            shares[part] = numbers[:own]
            if other in self.asked:
                received[self.asked[other]] += numbers[own:]
        return received + np.bincount(self.here, self.payments * shares[self.there], len(self.keys))


def risk_propagation(
    stg: DataFrame, passed_on: float = PASSED_ON, relative: float = 1e-3, absolute: float = 1e-5, links_at_once: int = LINKS_AT_ONCE
) -> DataFrame:
    """Every account with its risk; seeds are the accounts on either side of a fraud-labelled payment.

    Each payment links its two accounts in both directions. Seeds start with a risk of 1,
    and risks add up to the number of seeds. Accounts that no chain of payments joins to a
    seed have risk 0. Rounds go on until no risk changes by more than ``relative`` of itself
    or ``absolute``; payments that lack an account are left out.

    Plain rounds would shrink the error by ``passed_on`` each. As every link has a link back,
    two rounds can be combined to shrink it much faster (Chebyshev's method).
    """
    known = stg.where(F.col("origin_account").isNotNull() & F.col("dest_account").isNotNull())
    sides = known.select(F.explode(F.array("origin_account", "dest_account")).alias("account"), F.coalesce(F.col("is_fraud") == 1, F.lit(False)).alias("fraud"))
    accounts = sides.groupBy("account").agg(F.count(F.lit(1)).alias("links"), F.max("fraud").alias("is_seed")).persist(StorageLevel.MEMORY_AND_DISK)
    stored = [accounts]
    try:
        payments = (accounts.agg(F.sum("links")).first()[0] or 0) // 2
        # Names become numbers. Should two names ever share one, other numbers are taken.
        salt = next(n for n in count() if accounts.groupBy(account_key("account", n)).count().where("count > 1").isEmpty())
        keyed = accounts.withColumn("key", account_key("account", salt))
        # Few accounts have that many links.
        large = np.array([r["key"] for r in keyed.where(F.col("links") > links_at_once).select("key").collect()], np.int64)
        number = max(1, -(-payments // PAYMENTS_A_BLOCK))
        links = known.select(account_key("origin_account", salt).alias("a"), account_key("dest_account", salt).alias("b"))
        built = (
            _parted(keyed.select("key", "links", F.col("is_seed").cast("long")), number)
            .cogroup(_parted(links, number, large), number)
            .mapValues(lambda tables: _block(*tables, number))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        stored.append(built)
        asked = built.flatMap(lambda b: [(other, (b[0], b[1][1][part])) for other, part in b[1][0].partners.items()]).partitionBy(number)
        blocks = built.cogroup(asked, number).mapValues(_with_asked).persist(StorageLevel.MEMORY_AND_DISK)
        stored.append(blocks)
        # Single precision is far finer than the change that ends the rounds, unless that is very small.
        precision = np.float32 if relative >= 1e-5 else np.float64

        def next_round(risks, step: float):
            """Pass every account's risk on over its links, and go on from the round before by ``step``."""

            def send(block):
                (known_links,), (state,) = block[1]
                return [(other, (block[0], data)) for other, data in known_links.send(state[0], precision)]

            def update(parts):
                (block,), ((risk, before, _),), sent = parts
                new = (1 - passed_on) * block.seeds + passed_on * block.receive(sent, precision)
                if step > 1:
                    new = step * (new - before) + before
                change = np.abs(new - risk) / np.maximum(np.abs(new) * relative, absolute)
                return new, risk, float(change.max())

            sent = blocks.cogroup(risks, number).flatMap(send).partitionBy(number)
            return blocks.groupWith(risks, sent).mapValues(update).persist(StorageLevel.MEMORY_AND_DISK)

        risks = blocks.mapValues(lambda block: (block.seeds, np.zeros(len(block.seeds)), 0.0))
        step = 1.0
        while True:
            risks = next_round(risks, step)
            stored.append(risks)
            if risks.map(lambda b: b[1][2]).fold(0.0, max) <= 1:
                break
            # Only the last round is needed for the next.
            if len(stored) > 4:
                stored.pop(-2).unpersist()
            step = 1 / (1 - passed_on**2 * (step / 4 if step > 1 else 1 / 2))
        arrays = blocks.join(risks, number).map(lambda b: (b[1][0].keys.tobytes(), b[1][1][0].tobytes()))
        found = stg.sparkSession.createDataFrame(arrays, "keys binary, risks binary").mapInArrow(_unpacked, "key long, risk double")
        return checkpointed(keyed.join(found, "key").select("account", "is_seed", "risk"))
    finally:
        for data in stored:
            data.unpersist()


def account_key(account: str, salt: int) -> Column:
    """A number for an account's name; another ``salt`` gives other numbers."""
    return F.xxhash64(F.lit(salt), F.col(account))


def _parted(rows: DataFrame, blocks: int, large: np.ndarray | None = None):
    """Tables of three whole numbers a row, by the block of the first.

    With ``large``, rows are payments between two keys. Those between the same accounts become
    one link with their number, and a link belongs to the account that is not ``large``.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(np.array([column.to_numpy(zero_copy_only=False) for column in batch.columns], np.int64))
                size += batch.num_rows
            if size and (batch is None or size >= _ROWS_AT_ONCE):
                table = np.concatenate(held, axis=1)
                held, size = [], 0
                if large is not None:
                    table = _links(*table, large)
                block = table[0] % blocks
                order = np.argsort(block, kind="stable")
                numbers, starts = np.unique(block[order], return_index=True)
                data = [table[:, own].tobytes() for own in np.split(order, starts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(data, pa.binary())], ["block", "data"])

    return rows.mapInArrow(part, "block long, data binary").rdd.map(tuple).partitionBy(blocks)


def _links(a: np.ndarray, b: np.ndarray, large: np.ndarray) -> np.ndarray:
    turned = np.isin(a, large) & ~np.isin(b, large)
    a, b = np.where(turned, b, a), np.where(turned, a, b)
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
    return np.array([a[starts], b[starts], np.diff(np.append(starts, len(a)))])


def _table(parts: Iterable[bytes]) -> np.ndarray:
    return np.concatenate([np.empty((3, 0), np.int64), *(np.frombuffer(p, np.int64).reshape(3, -1) for p in parts)], axis=1)


def _block(accounts: Iterable[bytes], links: Iterable[bytes], blocks: int) -> tuple[Block, np.ndarray]:
    """A block, and the keys of the accounts that its links lead to."""
    keys, leaving, seeds = (own := _table(accounts))[:, np.argsort(own[0])]
    here, there, payments = _table(links)
    others, places = np.unique(there, return_inverse=True)
    # Accounts of the same block stand together.
    order = np.argsort(others % blocks, kind="stable")
    others, rank = others[order], np.argsort(order)
    numbers, starts = np.unique(others % blocks, return_index=True)
    partners = {int(n): slice(int(a), int(b)) for n, a, b in zip(numbers, starts, np.append(starts[1:], len(others)))}
    here, there = np.searchsorted(keys, here).astype(np.int32), rank[places].astype(np.int32)
    return Block(keys, leaving, seeds.astype(float), here, there, payments, partners), others


def _with_asked(parts: tuple[Iterable[tuple[Block, np.ndarray]], Iterable[tuple[int, np.ndarray]]]) -> Block:
    ((block, _),), asked = parts
    block.asked = {other: np.searchsorted(block.keys, keys).astype(np.int32) for other, keys in asked}
    return block


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, risks in zip(batch["keys"], batch["risks"]):
            yield pa.RecordBatch.from_arrays([np.frombuffer(keys.as_py(), np.int64), np.frombuffer(risks.as_py(), np.float64)], ["key", "risk"])
