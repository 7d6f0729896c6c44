"""Accounts that behave unlike all others, found by an isolation forest without fraud labels.

Random cuts part an account with unusual behaviour from the others sooner than a common
one. The trees are grown from a bounded sample of accounts; every account is scored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEHAVIOUR = ("payments", "active_hours", "busiest_hour", "largest_amount", "smallest_amount", "transfer_share")
#: Accounts that the trees are grown from, about; all are taken if there are fewer.
SAMPLED_ACCOUNTS = 20_000
TREES = 100
ACCOUNTS_PER_TREE = 256
#: Cuts on the way to a leaf; as many halve a tree's accounts down to one.
DEPTH = 8
FOREST_SCHEMA = "tree int, node int, feature int, cut double, cuts double"


def account_behaviour(fact: DataFrame) -> DataFrame:
    """One row per origin account with the numbers that describe what it does.

    Hours are added up first, so that a busy account is spread over many tasks. Only counts and
    extremes are used: they do not depend on the order of the rows, as sums of fractions do.
    """
    amount = F.nanvl(F.col("amount"), F.lit(None).cast("double"))
    hours = fact.where(F.col("origin_account").isNotNull()).groupBy("origin_account", "step_hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(amount).alias("largest"),
        F.min(amount).alias("smallest"),
        F.count_if(F.col("transaction_type") == "TRANSFER").alias("transfers"),
    )
    return hours.groupBy("origin_account").agg(
        F.sum("n").alias("payments"),
        F.count("step_hour").alias("active_hours"),
        F.max("n").alias("busiest_hour"),
        F.coalesce(F.max("largest"), F.lit(0.0)).alias("largest_amount"),
        F.coalesce(F.min("smallest"), F.lit(0.0)).alias("smallest_amount"),
        (F.sum("transfers") / F.sum("n")).alias("transfer_share"),
    )


def _scaled(behaviour: pd.DataFrame) -> np.ndarray:
    """Counts and amounts by their order of magnitude."""
    numbers = np.clip(behaviour.to_numpy(dtype=np.float64), -1e300, 1e300)
    return np.sign(numbers) * np.log1p(np.abs(numbers))


def _usual_cuts(rows: int) -> float:
    """Cuts that part one of so many rows from the others on average."""
    return float(2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows) if rows > 2 else float(rows == 2)


def _grow(points: np.ndarray, draw: np.random.Generator) -> list[tuple[int, int, float, float]]:
    """Nodes of one tree as (node, feature, cut, cuts); node n leads to 2n + 1 and 2n + 2, a leaf has feature -1."""
    nodes, waiting = [], [(0, 0, points)]
    while waiting:
        node, depth, inside = waiting.pop()
        low, high = inside.min(axis=0), inside.max(axis=0)
        differing = np.flatnonzero(low < high)
        if depth == DEPTH or not len(differing):
            nodes.append((node, -1, 0.0, depth + _usual_cuts(len(inside))))
            continue
        feature = int(draw.choice(differing))
        cut = float(draw.uniform(low[feature], high[feature]))
        above = inside[:, feature] > cut
        nodes.append((node, feature, cut, 0.0))
        waiting += [(2 * node + 1, depth + 1, inside[~above]), (2 * node + 2, depth + 1, inside[above])]
    return nodes


def grow_forest(behaviour: DataFrame, seed: int = 5) -> DataFrame:
    """Grow the trees from a sample of accounts; one row per node. No accounts give no trees."""
    share = min(1.0, SAMPLED_ACCOUNTS / max(1, behaviour.count()))
    place = F.pmod(F.xxhash64(F.lit(seed), "origin_account"), F.lit(1 << 30))
    sample = behaviour.where(place < int(share * (1 << 30))).select(*BEHAVIOUR).toPandas()
    points = _scaled(sample.sort_values(list(BEHAVIOUR)))
    draw = np.random.default_rng(seed)
    nodes = []
    for tree in range(TREES if len(points) else 0):
        chosen = draw.choice(len(points), min(ACCOUNTS_PER_TREE, len(points)), replace=False)
        nodes += [(tree, *node) for node in _grow(points[chosen], draw)]
    return behaviour.sparkSession.createDataFrame(nodes, FOREST_SCHEMA)


def score_accounts(behaviour: DataFrame, forest: DataFrame) -> DataFrame:
    """Every account with its number of payments and a score from 0 to 1; the fewer cuts it takes, the higher."""
    nodes = forest.toPandas()
    shape = (TREES, 2 ** (DEPTH + 1) - 1)
    feature, cut, cuts = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
    at = nodes["tree"], nodes["node"]
    feature[at], cut[at], cuts[at] = nodes["feature"], nodes["cut"], nodes["cuts"]
    usual = max(1.0, _usual_cuts(ACCOUNTS_PER_TREE))

    @F.pandas_udf("double")
    def score(numbers: pd.DataFrame) -> pd.Series:
        points = _scaled(numbers)
        rows, taken = np.arange(len(points)), np.zeros(len(points))
        for tree in range(TREES):
            node = np.zeros(len(points), dtype=np.int64)
            for _ in range(DEPTH):
                by = feature[tree, node]
                below = 2 * node + 1 + (points[rows, by] > cut[tree, node])
                node = np.where(by >= 0, below, node)
            taken += cuts[tree, node]
        return pd.Series(2.0 ** (-taken / TREES / usual))

    return behaviour.select("origin_account", "payments", score(F.struct(*BEHAVIOUR)).alias("score"))
