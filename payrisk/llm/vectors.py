"""Near-duplicate vectors by NN-descent.

Each round links vectors that fall on the same side of new random planes, so that even a
pair far from all others is met in the end. It then compares every vector's neighbours
with one another, because a neighbour's neighbour is likely a neighbour too. Lists in
which every entry is a near duplicate are too short, and grow. An audit against all
vectors decides whether to go on.

The graph only has to connect near duplicates. Lists may be full of a vector's own crowd,
so crowded groups are held against one another exactly. How many near duplicates each
vector has is counted exactly afterwards, inside each connected group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import group_starts, settled, spread, whole_groups
from payrisk.operators.components import connected_components

#: Vectors compared in one piece; larger groups are cut into pieces.
PIECE = 1000
#: The same where only counts leave a task. Vectors travel once for each piece of their group.
LARGE_PIECE = 10_000
#: Sets of random planes that each round draws.
TREES = 8
#: Neighbours whose cosine is this far below the threshold still lead to near duplicates.
MARGIN = 0.2
#: Vectors that the audit compares with all others.
AUDITED = 1000


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors of a column of equally long arrays, in double precision."""
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1)
    # Scaled by the largest part first, so that no square overflows or vanishes.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _by_task(rows: DataFrame, compare: Callable[[pa.Table], dict[str, np.ndarray] | None], schema: str) -> DataFrame:
    """Run ``compare`` on the rows of each task; every task has a bounded number of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["task"]):
            starts = [*group_starts(table, ["task"]).tolist(), table.num_rows]
            for a, b in zip(starts, starts[1:]):
                if out := compare(table.slice(a, b - a)):
                    yield pa.RecordBatch.from_pydict(out)

    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, schema)


def _rounded(cosines: np.ndarray, threshold: float) -> np.ndarray:
    """Cosines that are alike wherever a pair is met; none changes to the other side of the threshold."""
    rounded = cosines.round(9)
    return np.where((cosines >= threshold) == (rounded >= threshold), rounded, np.where(cosines >= threshold, threshold, threshold - 1e-9))


def _best_of_group(length: int, least: float, threshold: float) -> Callable[[pa.Table], dict[str, np.ndarray] | None]:
    """For each vector of a group, its ``length`` closest others with a cosine of at least ``least``."""

    def compare(table: pa.Table) -> dict[str, np.ndarray] | None:
        nodes, first = np.unique(table["node"].to_numpy(), return_index=True)
        vectors = _matrix(table["vector"])[first]
        cosines = vectors @ vectors.T
        np.fill_diagonal(cosines, -1)
        if len(nodes) > length + 1:
            row = np.repeat(np.arange(len(nodes)), length)
            column = np.argpartition(-cosines, length, axis=1)[:, :length].ravel()
            good = cosines[row, column] >= least
            row, column = row[good], column[good]
        else:
            row, column = np.nonzero(cosines >= least)
        if len(row):
            return {"node": nodes[row], "near": nodes[column], "cosine": _rounded(cosines[row, column], threshold)}
        return None

    return compare


_EDGES = "node long, near long, cosine double"


def _planes(size: int) -> int:
    """Planes in a set, so that they part ``size`` vectors into groups of a third of a piece."""
    return max(1, int(np.ceil(np.log2(max(2, size) / (PIECE / 3)))))


def _chance(size: int, threshold: float, rounds: int) -> float:
    """Chance that two vectors with a cosine of ``threshold`` share a side of some set of planes within so many rounds."""
    angle = np.arccos(np.clip(threshold, -1, 1))
    return 1 - (1 - (1 - angle / np.pi) ** _planes(size)) ** (TREES * rounds)


def _same_sides(nodes: DataFrame, size: int, length: int, least: float, threshold: float, number: int) -> DataFrame:
    """Compare vectors that lie on the same side of some random planes, for several sets of planes; each ``number`` draws others."""
    planes = _planes(size)

    @F.arrow_udf("array<long>")
    def sides(vectors: pa.Array) -> pa.Array:
        widths = vectors.value_lengths().to_numpy()
        numbers = np.zeros((len(vectors), TREES), dtype=np.int64)
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            unit = _matrix(pa.chunked_array([vectors.take(pa.array(rows))]))
            normals = np.random.default_rng([width, number]).standard_normal((width, TREES * planes))
            bits = (unit @ normals > 0).reshape(len(rows), TREES, planes)
            numbers[rows] = bits @ (1 << np.arange(planes, dtype=np.int64))
        return pa.ListArray.from_arrays(np.arange(0, numbers.size + 1, TREES, dtype=np.int32), pa.array(numbers.ravel()))

    placed = nodes.select("node", "vector", F.posexplode(sides("vector")).alias("tree", "side"), F.size("vector").alias("width"))
    counts = placed.groupBy("width", "tree", "side").agg(F.ceil(F.count("*") / PIECE).alias("pieces"))
    piece = F.pmod(F.xxhash64("tree", "node"), F.col("pieces"))
    tasks = placed.join(counts, ["width", "tree", "side"]).select(F.xxhash64("width", "tree", "side", piece).alias("task"), "node", "vector")
    return _by_task(tasks, _best_of_group(length, least, threshold), _EDGES)


def _lists(edges: DataFrame, length: int, threshold: float) -> DataFrame:
    """Each vector's closest neighbours; a list full of near duplicates may be four times as long."""
    entries = F.sort_array(F.collect_set(F.struct("cosine", "near")), asc=False)
    lists = edges.groupBy("node").agg(entries.alias("found"))
    near = F.size(F.filter("found", lambda e: e["cosine"] >= threshold))
    kept = F.greatest(F.lit(length), F.least(near, F.lit(4 * length)))
    return lists.select("node", F.explode(F.slice("found", F.lit(1), kept)).alias("e")).select("node", "e.near", "e.cosine")


def _descend(graph: DataFrame, nodes: DataFrame, length: int, least: float, threshold: float) -> DataFrame:
    """Compare the neighbours of every vector with one another, in both directions of the graph."""
    pairs = graph.select("node", "near").union(graph.select("near", "node"))
    around = pairs.union(graph.select("node", F.col("node").alias("near"))).distinct().toDF("centre", "member")
    counts = around.groupBy("centre").agg(F.ceil(F.count("*") / PIECE).alias("pieces"))
    piece = F.pmod(F.xxhash64("member"), F.col("pieces"))
    tasks = around.join(counts, "centre").select(F.xxhash64("centre", piece).alias("task"), F.col("member").alias("node"))
    return _by_task(tasks.join(nodes.select("node", "vector"), "node"), _best_of_group(length, least, threshold), _EDGES)


def _recall(nodes: DataFrame, graph: DataFrame, size: int, length: int, threshold: float) -> float:
    """Share of its near duplicates that the graph has for a vector on average, from a sample compared with all others.

    A list cannot show more entries than it is long, so longer ones count up to that.
    Vectors with few and with many near duplicates are averaged apart; the lower share counts.
    """
    sample = nodes.where(spread(9, "node") < AUDITED / max(1, size)).select("node", "vector").collect()
    by_width: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for width in {len(r["vector"]) for r in sample}:
        own = [r for r in sample if len(r["vector"]) == width]
        vectors = _matrix(pa.chunked_array([pa.array([r["vector"] for r in own])]))
        by_width[width] = np.array([r["node"] for r in own]), vectors
    sent = nodes.sparkSession.sparkContext.broadcast(by_width)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["vector"].value_lengths().to_numpy()
            for width, (audited, vectors) in sent.value.items():
                rows = pa.Table.from_batches([batch]).filter(pa.array(widths == width))
                if rows.num_rows:
                    near = vectors @ _matrix(rows["vector"]).T >= threshold
                    near &= audited[:, None] != rows["node"].to_numpy()[None, :]
                    yield pa.RecordBatch.from_pydict({"node": audited, "partners": near.sum(axis=1)})

    true = nodes.select("node", "vector").mapInArrow(compare, "node long, partners long").groupBy("node").agg(F.sum("partners").alias("partners"))
    found = graph.where(F.col("cosine") >= threshold).groupBy("node").agg(F.count("*").alias("found"))
    shown = F.least("partners", F.lit(length))
    share = F.least(shown, F.coalesce("found", F.lit(0))) / shown
    shares = true.where("partners > 0").join(found, "node", "left").groupBy(F.col("partners") > length).agg(F.avg(share).alias("share"))
    return min((r["share"] for r in shares.collect()), default=1.0)


def _pairwise(rows: DataFrame, group: str, item: str, size: int = PIECE) -> DataFrame:
    """Tasks in which every two rows of a group meet, piece against piece; ``alone`` marks a piece by itself."""
    pieces = rows.groupBy(group).agg(F.ceil(F.count("*") / size).alias("pieces"))
    cut = rows.join(pieces, group).withColumn("piece", F.pmod(F.xxhash64(item), F.col("pieces")))
    met = cut.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("other"))
    low, high = F.least("piece", "other"), F.greatest("piece", "other")
    return met.select(F.xxhash64(group, low, high).alias("task"), *rows.columns, "piece", (low == high).alias("alone"))


def _new_here(table: pa.Table) -> np.ndarray:
    """Which pairs of a task of ``_pairwise`` no other task has."""
    piece = table["piece"].to_numpy()
    return ~np.eye(len(piece), dtype=bool) if table["alone"][0].as_py() else piece[:, None] != piece[None, :]


def _bridged(grouped: DataFrame, length: int, threshold: float) -> DataFrame:
    """Join groups of more than ``length`` vectors that hold near duplicates of one another.

    Smaller groups cannot fill a list, so the graph has their links. Pieces of crowded
    groups are compared unless the cones around them are too far apart for any link.
    """
    sizes = grouped.groupBy("component").agg(F.count("*").alias("rows")).where(F.col("rows") > length)
    piece = F.pmod(F.xxhash64("node"), F.ceil(F.col("rows") / PIECE))
    crowds = settled(grouped.join(sizes, "component").select(F.xxhash64("component", piece).alias("task"), "component", "vector"))

    def cone(table: pa.Table) -> dict[str, object]:
        vectors = _matrix(table["vector"])
        centre = vectors.sum(axis=0)
        centre = centre / np.linalg.norm(centre) if np.linalg.norm(centre) > 1e-9 else vectors[0]
        angle = np.arccos(np.clip((vectors @ centre).min(), -1, 1))
        return {"cone": table["task"].to_numpy()[:1], "component": table["component"].to_numpy()[:1], "centre": [centre.tolist()], "angle": [angle]}

    reach = np.arccos(np.clip(threshold, -1, 1)) + 1e-6

    def close(table: pa.Table) -> dict[str, np.ndarray]:
        cones, component, angle = (table[c].to_numpy() for c in ("cone", "component", "angle"))
        centres = _matrix(table["centre"])
        apart = np.arccos(np.clip(centres @ centres.T, -1, 1))
        near = (apart <= angle[:, None] + angle[None, :] + reach) & (component[:, None] < component[None, :]) & _new_here(table)
        left, right = np.nonzero(near)
        return {"left": cones[left], "right": cones[right]}

    cones = _by_task(crowds, cone, "cone long, component long, centre array<double>, angle double")
    cones = settled(cones.withColumn("width", F.size("centre")))
    pairs = settled(_by_task(_pairwise(cones, "width", "cone"), close, "left long, right long"))
    sides = pairs.select(F.xxhash64("left", "right").alias("pair"), F.explode(F.array("left", "right")).alias("task"))

    def linked(table: pa.Table) -> dict[str, np.ndarray] | None:
        component, vectors = table["component"].to_numpy(), _matrix(table["vector"])
        first = component == component[0]
        if (vectors[first] @ vectors[~first].T >= threshold).any():
            return {"left": component[first][:1], "right": component[~first][:1]}
        return None

    met = crowds.join(sides, "task").select(F.col("pair").alias("task"), "component", "vector")
    links = settled(_by_task(met, linked, "left long, right long"))
    if links.isEmpty():
        return grouped
    joined = connected_components(links, "left", "right").toDF("component", "joined")
    return settled(grouped.join(joined, "component", "left").withColumn("component", F.coalesce("joined", "component")).drop("joined"))


def _count_links(grouped: DataFrame, threshold: float) -> DataFrame:
    """Near duplicates of every vector within its group, piece against piece. Only counts leave a task."""
    tasks = _pairwise(grouped.select("component", "node", "copies", "vector"), "component", "node", LARGE_PIECE)

    def compare(table: pa.Table) -> dict[str, np.ndarray]:
        nodes, copies, piece = (table[c].to_numpy() for c in ("node", "copies", "piece"))
        vectors, alone = _matrix(table["vector"]), table["alone"][0].as_py()
        links = np.zeros(len(nodes), dtype=np.int64)
        for at in range(0, len(nodes), PIECE):
            tile = slice(at, at + PIECE)
            near = vectors[tile] @ vectors.T >= threshold
            near &= nodes[tile, None] != nodes if alone else piece[tile, None] != piece
            links[tile] = near @ copies.astype(np.float64)
        return {"node": nodes, "links": links}

    return _by_task(tasks, compare, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.95,
    length: int = 10,
    recall: float = 0.98,
    most_rounds: int = 6,
) -> DataFrame:
    """Group vectors linked by a cosine of at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly) and
    ``component_id``, the smallest id reachable by links. Equal vectors are compared
    once and linked with each other. Vectors that are null, empty or zero, or that hold
    a null or a number that is not finite, are linked with nothing, as are vectors of
    different length. Extra columns are ignored; an empty table gives an empty result.

    Neighbour lists hold ``length`` entries, and up to four times as many while all of
    them are near duplicates. Rounds go on until any pair was met with a chance of
    ``recall`` and the audit finds that share of the near duplicates. If ``most_rounds``
    are not enough, a RuntimeError says so.
    """
    given = rows.select(F.col(id_column).alias("id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    linkable = given.where(usable & F.col("id").isNotNull())
    nodes = settled(linkable.groupBy("vector").agg(F.min("id").cast("long").alias("node"), F.count("*").alias("copies")))
    size, least = nodes.count(), threshold - MARGIN
    graph = rows.sparkSession.createDataFrame([], _EDGES)
    for number in range(most_rounds):
        graph = settled(_lists(graph.union(_same_sides(nodes, size, length, least, threshold, number)), length, threshold))
        graph = settled(_lists(graph.union(_descend(graph, nodes, length, least, threshold)), length, threshold))
        if _chance(size, threshold, number + 1) >= recall and _recall(nodes, graph, size, length, threshold) >= recall:
            break
    else:
        raise RuntimeError(f"{most_rounds} rounds do not find {recall} of the near duplicates; allow more")
    components = connected_components(graph.where(F.col("cosine") >= threshold), "node", "near")
    grouped = _bridged(settled(nodes.join(components, "node")), length, threshold)
    links = _count_links(grouped, threshold)
    named = settled(
        nodes.join(grouped.select("node", "component"), "node", "left")
        .join(links, "node", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    # Unusable vectors match nothing here and keep their own ids.
    return given.join(named, "vector", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", F.col("id").cast("long")).alias("component_id"),
    )
