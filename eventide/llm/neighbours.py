"""Approximate nearest neighbours on a graph built by NN-descent.

The graph starts from leaves of random projection trees: within a leaf, every
vector meets every other. Then each vector introduces its neighbours to one
another, and each keeps the nearest it has met. A query walks the graph from its
own place, always on from the nearest vectors found so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventide.session import materialize

NEIGHBOURS = 24
TREES = 6
#: Vectors in a leaf, about, and at most; a fuller one is cut along a line through it.
LEAF, FULL_LEAF = 300, 1000
#: Vectors on which the trees' thresholds are fitted, at most; every vector is indexed.
SAMPLE = 8192
#: Introductions end when they change less than this share of all neighbours.
FEW_CHANGES = 0.1
BEAM = 300
#: Steps of the walk broadcast what they ask for up to this many rows of less than 1 KB, and shuffle beyond.
BROADCAST_ROWS = 200_000
FOUND = "node long, near array<struct<distance:float,node:long>>"


def usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """`id` and `v` of vectors without NULL, infinite or NaN components, not all zero, of the commonest length."""
    good = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).where(
        F.expr("id IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(v, x -> x != 0)"))
    length = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("v") == (length["n"] if length else 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of packed 32-bit floats, in double precision: copies that differ in their last digits stay apart."""
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float32).reshape(len(vectors), -1).astype(np.float64)


def nearest(x: np.ndarray, nodes: np.ndarray, most: int) -> pa.RecordBatch:
    """For each row of `x`, the `most` nearest others."""
    squares = (x * x).sum(1)
    gaps = np.maximum(np.nan_to_num(squares[:, None] + squares - 2 * x @ x.T, nan=np.inf), 0)
    np.fill_diagonal(gaps, np.inf)
    most = min(most, len(x) - 1)
    best = np.argpartition(gaps, most - 1, axis=1)[:, :most]
    near = pa.StructArray.from_arrays([pa.array(np.take_along_axis(gaps, best, 1).ravel().astype(np.float32)), pa.array(nodes[best].ravel())], ["distance", "node"])
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * most, near)], names=["node", "near"])


def each_group(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Meet the members (columns `place`, `node`, `v`) of each place; rows come sorted by place.

    Of a place with more than FULL_LEAF members, those next to each other in the sorted rows meet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            place = table["place"].to_numpy()
            edges = np.flatnonzero(np.diff(place, prepend=~place[:1], append=~place[-1:]))
            edges = np.unique(np.concatenate([np.append(np.arange(a, b, FULL_LEAF), b) for a, b in zip(edges, edges[1:], strict=False)]))
            yield from met(table.slice(0, edges[-2]), edges[:-1])
            rest = table.slice(edges[-2])
        if rest is not None:
            yield from met(rest, np.array([0, rest.num_rows]))

    def met(table: pa.Table, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        if table.num_rows:
            x, nodes = matrix(table["v"].combine_chunks()), table["node"].to_numpy()
            out = [nearest(x[a:b], nodes[a:b], most) for a, b in zip(edges, edges[1:], strict=False) if b - a > 1]
            if out:
                yield pa.Table.from_batches(out).combine_chunks().to_batches()[0]

    return run


def leaves(vectors: DataFrame, count: int) -> DataFrame:
    """`place`, `node`, `v` and `side`: each vector in one leaf of each of TREES random projection trees, and where it lies along one more axis."""
    share = min(1.0, SAMPLE / max(1, count))
    sample = vectors.where(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("v").toPandas()
    x = matrix(pa.array(sample.v, pa.binary())) if len(sample) else np.zeros((0, 1))
    depth, fitted = max(0, int(np.ceil(np.log2(max(1, count / LEAF))))), int(np.log2(max(1, len(x) / 16)))
    axes = np.random.default_rng(3).normal(size=(TREES, depth + 1, x.shape[1]))

    def split(x: np.ndarray, tree: int, halves: list[np.ndarray] | None) -> tuple[np.ndarray, list[np.ndarray]]:
        """Leaf of each row. Beyond the depth that the sample can fit, a node uses its ancestor's threshold."""
        leaf, made = np.zeros(len(x), np.int64), []
        for level in range(depth):
            side, node = x @ axes[tree, level], leaf >> max(0, level - fitted)
            if halves is None:
                made.append(np.array([np.median(side[node == k]) if (node == k).any() else 0 for k in range(1 << min(level, fitted))]))
            leaf = leaf * 2 + (side > (halves or made)[level][node])
        return leaf, made

    halves = [split(x, tree, None)[1] for tree in range(TREES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("v"))
            for tree in range(TREES):
                yield pa.RecordBatch.from_arrays([pa.array(split(x, tree, halves[tree])[0] * TREES + tree), *batch.columns, pa.array(x @ axes[tree, depth])], names=["place", "node", "v", "side"])

    return vectors.select("node", "v").mapInArrow(run, "place long, node long, v binary, side double")


def nearest_met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The NEIGHBOURS nearest of all that each node (column `lists`: what it met, list by list) has met, each once."""
    for batch in batches:
        outer = batch.column("lists")
        inner = outer.flatten()
        met = inner.flatten()
        row = np.repeat(np.repeat(np.arange(len(outer)), np.diff(outer.offsets)), np.diff(inner.offsets))
        distance, other = met.field("distance").to_numpy(), met.field("node").to_numpy()
        # The same pair may differ in the last digit from one meeting to the next: its nearest counts.
        order = np.lexsort((distance, other, row))
        row, distance, other = row[order], distance[order], other[order]
        once = np.flatnonzero(np.diff(row, prepend=-1).astype(bool) | np.diff(other, prepend=-1).astype(bool))
        once = once[np.lexsort((other[once], distance[once], row[once]))]
        starts = np.searchsorted(row[once], np.arange(len(outer)))
        kept = once[np.arange(len(once)) - starts[row[once]] < NEIGHBOURS]
        near = pa.StructArray.from_arrays([pa.array(distance[kept]), pa.array(other[kept])], ["distance", "node"])
        ends = np.searchsorted(row[kept], np.arange(len(outer) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.ListArray.from_arrays(ends, near)], names=["node", "near"])


def merged(*found: DataFrame) -> DataFrame:
    """The nearest of all that each node has met."""
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    return materialize(rows.groupBy("node").agg(F.collect_list("near").alias("lists")).mapInArrow(nearest_met, FOUND))


def links(graph: DataFrame) -> DataFrame:
    """`node` and `other`: each node with its neighbours and with the nearest of those whose neighbour it is."""
    known = graph.select("node", F.explode("near").alias("n")).select("node", F.col("n.node").alias("other"), "n.distance")
    back = known.withColumn("k", F.row_number().over(W.partitionBy("other").orderBy("distance", "node"))).where(F.col("k") <= NEIGHBOURS // 2)
    return known.select("node", "other").union(back.select("other", "node")).distinct()


def neighbour_graph(vectors: DataFrame) -> DataFrame:
    """`node` and `near`, its nearest neighbours found, over `node` and `v` (packed 32-bit floats, no two alike)."""
    meet = lambda rows, most: rows.repartition("place").sortWithinPartitions("place", "side", "node").select("place", "node", "v").mapInArrow(each_group(most), FOUND)
    count = vectors.count()
    graph, changed = merged(meet(leaves(vectors, count), NEIGHBOURS)), 1.0
    while changed > FEW_CHANGES:
        before = graph
        guests = links(graph).select(F.col("node").alias("place"), F.col("other").alias("node")).union(graph.select("node", "node"))
        graph = merged(graph, meet(guests.join(vectors, "node").select("place", "node", "v", F.lit(0.0).alias("side")), NEIGHBOURS // 4))
        new = F.size(F.array_except("near.node", "old.node"))
        pairs = graph.join(before.select("node", F.col("near").alias("old")), "node")
        changed = (pairs.agg(F.sum(new)).first()[0] or 0) / max(1, count * NEIGHBOURS)
    return graph


def gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Squared distance of `v` and `q`, where it is no more than `worst`."""
    for batch in batches:
        if batch.num_rows:
            score = np.square(matrix(batch.column("v")) - matrix(batch.column("q"))).sum(1).astype(np.float32)
            near = pa.array(score <= batch.column("worst").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("own"), batch.column("node"), pa.array(score)], names=["own", "node", "score"]).filter(near)


def small(rows: DataFrame, count: int) -> DataFrame:
    """`rows`, to be broadcast if they are few."""
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows


def walk(starts: DataFrame, graph: DataFrame, vectors: DataFrame) -> DataFrame:
    """`own` and `node`: the BEAM nearest nodes found from each node `own` of `starts`.

    In each step, all nodes among the nearest that were not asked before name their
    neighbours. The walk ends when none is left to ask. Only the nearest BEAM are
    remembered: a node that once fell out of them is too far to come in again.
    """
    edges = materialize(links(graph))
    places = materialize(starts.join(vectors, starts["own"] == vectors["node"]).select("own", F.col("v").alias("q")))
    count = places.count()
    nearest_first = W.partitionBy("own").orderBy("score", "node")
    beam = places.select("own", F.col("own").alias("node"), F.lit(0.0).cast("float").alias("score"), F.lit(False).alias("asked"))
    while True:
        asking = beam.where("NOT asked").select("own", "node")
        number = asking.count()
        if not number:
            return beam.select("own", "node")
        reached = edges.join(small(asking, number), "node").select("own", F.col("other").alias("node")).repartition("node").distinct()
        worst = beam.groupBy("own").agg(F.when(F.count("*") >= BEAM, F.max("score")).otherwise(F.lit(float("inf"))).cast("float").alias("worst"))
        scored = reached.join(vectors, "node").join(small(places.join(worst, "own"), count), "own").select("own", "node", "v", "q", "worst").mapInArrow(gaps, "own long, node long, score float")
        known = beam.withColumn("asked", F.lit(True)).union(scored.withColumn("asked", F.lit(False)))
        once = known.groupBy("own", "node").agg(F.min("score").alias("score"), F.max("asked").alias("asked"))
        beam = materialize(once.withColumn("k", F.row_number().over(nearest_first)).where(F.col("k") <= BEAM).drop("k"))


def nearest_vectors(rows: DataFrame, is_query: str, most: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """`query_id`, `rank`, `vec_id` and `score`: for each row that `is_query` holds for, its `most` nearest other rows found.

    `score` is the Euclidean distance in double precision; ties go to the smaller
    id. Vectors that are NULL, all zero, or hold a NULL or non-finite component take
    no part; a repeated row counts once. Equal vectors are one node of the graph, and queries with equal vectors
    share one walk.
    """
    good = usable(rows, key, vector)
    alike = materialize(good.groupBy("v").agg(F.min("id").alias("node")))
    packed = materialize(packed_vectors(alike))
    members = materialize(good.join(alike, "v").select("node", "id").distinct())
    queries = members.where(F.expr(is_query.replace(key, "id"))).select(F.col("node").alias("own"), F.col("id").alias("query_id"))
    found = walk(queries.select("own").distinct(), neighbour_graph(packed), packed)
    gap = F.sqrt(F.expr("aggregate(zip_with(q, v, (a, b) -> (double(a) - double(b)) * (double(a) - double(b))), double(0), (s, x) -> s + x)"))
    pairs = found.join(alike, "node").join(alike.select(F.col("node").alias("own"), F.col("v").alias("q")), "own").select("own", "node", gap.alias("score"))
    # One more than asked for, since a query is among its own nearest.
    first = members.withColumn("k", F.row_number().over(W.partitionBy("node").orderBy("id"))).where(F.col("k") <= most + 1).select("node", "id")
    near = pairs.withColumn("k", F.rank().over(W.partitionBy("own").orderBy("score"))).where(F.col("k") <= most + 1).join(first, "node")
    near = near.withColumn("k", F.row_number().over(W.partitionBy("own").orderBy("score", "id"))).where(F.col("k") <= most + 1).select("own", "id", "score")
    ranked = near.join(queries, "own").where("id != query_id").withColumn("rank", F.row_number().over(W.partitionBy("query_id").orderBy("score", "id")))
    return ranked.where(F.col("rank") <= most).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def packed_vectors(alike: DataFrame) -> DataFrame:
    """`node` and its vector as packed 32-bit floats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column("v")
            x = v.flatten().to_numpy().astype(np.float32).reshape(len(v), -1)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([row.tobytes() for row in x], pa.binary())], names=["node", "v"])

    return alike.select("node", "v").mapInArrow(run, "node long, v binary")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 100 = 0")
