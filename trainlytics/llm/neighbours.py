"""Approximate nearest neighbours through learned partitions.

A neighbour graph of a bounded sample of vectors is cut into parts of equal size
that split few neighbours. A small classifier learns which parts a vector's
neighbours lie in. It files every vector under its likeliest part and sends each
query to several of the most probable ones, where exact cosines rank the
candidates.

Vectors that are NULL or zero, hold a NULL or non-finite component, have no id or
another length than most take no part. An id that occurs more than once counts
with its best match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trainlytics.operators.materialize import materialize

SAMPLE_ROWS = 8_000
GRAPH_DEGREE = 10
ROWS_PER_PART = 250
#: Share of the sample's neighbours that must lie in the parts a query is sent to.
WANTED_RECALL = 0.97
BLOCK_ROWS = 4_096


@dataclass
class Router:
    """A linear classifier from unit vectors to parts; ``probes`` is how many of them a query needs."""

    weights: np.ndarray
    bias: np.ndarray
    probes: int = 1

    def rank(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The n most probable parts of each vector, likeliest first."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        # Rounded, so that equal vectors go to the same part wherever they stand in a batch.
        logits = np.round(unit @ self.weights + self.bias, 6)
        return np.argsort(-logits, axis=1, kind="stable")[:, :n]


def nearest_in_sample(unit: np.ndarray, degree: int) -> np.ndarray:
    """The nearest other rows of each row."""
    out = np.zeros((len(unit), degree), np.int64)
    for at in range(0, len(unit), 1000):
        near = unit[at : at + 1000] @ unit.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -2
        out[at : at + 1000] = np.argpartition(-near, degree - 1, axis=1)[:, :degree]
    return out


def balanced_parts(unit: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """A part for each row: halved along main directions first, then moved towards neighbours while parts stay balanced."""
    part = np.zeros(len(unit), np.int64)
    for level in range(int(np.log2(parts))):
        for p in range(1 << level):
            own = np.flatnonzero(part == p)
            centred = unit[own] - unit[own].mean(axis=0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[own[np.argsort(along, kind="stable")[len(own) // 2 :]]] += 1 << level
    room = int(1.1 * len(unit) / parts) + 1
    for _ in range(rounds):
        votes = np.zeros((len(unit), parts))
        np.add.at(votes, (np.repeat(np.arange(len(unit)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        votes[np.arange(len(unit)), part] += 0.5
        wish = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(unit)), part]
        filled = np.bincount(part, minlength=parts)
        moved = 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if filled[wish[i]] < room:
                filled[part[i]] -= 1
                filled[wish[i]] += 1
                part[i] = wish[i]
                moved += 1
        if not moved:
            break
    return part


def fit_router(vectors: np.ndarray) -> Router:
    """Learns the parts of a sample of vectors."""
    unit = np.unique(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), axis=0)
    parts = 1 << max(0, int(np.log2(max(1, len(unit) / ROWS_PER_PART))))
    if parts == 1:
        return Router(np.zeros((vectors.shape[1], 1)), np.zeros(1))
    graph = nearest_in_sample(unit, GRAPH_DEGREE)
    part = balanced_parts(unit, graph, parts)
    target = np.full((len(unit), parts), 0.0)
    np.add.at(target, (np.repeat(np.arange(len(unit)), GRAPH_DEGREE), part[graph].ravel()), 0.5 / GRAPH_DEGREE)
    target[np.arange(len(unit)), part] += 0.5
    x = np.hstack([unit, np.ones((len(unit), 1))])
    w, mean, spread = np.zeros((x.shape[1], parts)), 0.0, 0.0
    for step in range(1, 301):
        logits = x @ w
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        slope = x.T @ (p / p.sum(axis=1, keepdims=True) - target) / len(x)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        w -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    router = Router(w[:-1], w[-1])
    filed = router.rank(unit, 1)[:, 0]
    place = np.argsort(router.rank(unit, parts), axis=1)[np.arange(len(unit))[:, None], filed[graph]]
    router.probes = int(np.searchsorted(np.cumsum(np.bincount(place.ravel())), WANTED_RECALL * place.size)) + 1
    return router


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _nearest_in_block(k: int):
    """Exact top k of each query among the rows of one block."""

    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [np.zeros(0, np.int64)], "vec_id": [np.zeros(0, np.int64)], "score": [np.zeros(0)]}
        if rows.num_rows and queries.num_rows:
            ids, x = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
            length = np.sqrt((x * x).sum(axis=1))
            for at in range(0, queries.num_rows, 256):
                part = queries.slice(at, 256)
                q_ids, q = part["query_id"].to_numpy(), _matrix(part["vector"])
                q_length = np.sqrt((q * q).sum(axis=1))
                near = (q / q_length[:, None]) @ (x / length[:, None]).T
                near[q_ids[:, None] == ids[None, :]] = -2
                least = np.partition(near, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                # All that could tie are scored again, pair by pair, so that equal vectors get equal scores.
                i, j = np.nonzero((near >= least[:, None] - 1e-9) & (near > -2))
                score = (q[i] * x[j]).sum(axis=1) / (q_length[i] * length[j])
                order = np.lexsort((ids[j], -score, i))
                i, j, score = i[order], j[order], score[order]
                top = np.arange(len(i)) - np.searchsorted(i, i) < k
                for name, values in (("query_id", q_ids[i[top]]), ("vec_id", ids[j[top]]), ("score", score[top])):
                    found[name].append(values)
        return pa.table({name: np.concatenate(values) for name, values in found.items()})

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest ``vectors`` of each of ``queries``, itself excepted.

    Both have ``vec_id`` and ``embedding``. Ties go to the smaller id.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
        return df.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    rows = usable(vectors)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()["vector"]
    sizes = sample.map(len)
    width = int(sizes.mode()[0]) if len(sample) else 1
    router = fit_router(np.stack(sample[sizes == width])) if len(sample) else Router(np.zeros((1, 1)), np.zeros(1))

    def route(n: int):
        def run(batches):
            for batch in batches:
                if batch.num_rows:
                    chosen = router.rank(_matrix(batch.column(1)), n).astype(np.int32)
                    lists = pa.ListArray.from_arrays(np.arange(0, chosen.size + 1, n, dtype=np.int32), pa.array(chosen.ravel()))
                    yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "vector", "parts"])

        return run

    schema = "vec_id long, vector array<double>, parts array<int>"
    of_width = F.size("vector") == width
    index = materialize(rows.where(of_width).mapInArrow(route(1), schema).select("vec_id", "vector", F.col("parts")[0].alias("part")))
    # Large parts, such as one with very many equal vectors, are searched in several blocks.
    blocks = index.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = index.join(F.broadcast(blocks), "part").select(
        "vec_id", "vector", "part", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block")
    )
    asked = usable(queries).where(of_width).mapInArrow(route(router.probes), schema)
    asked = asked.select(F.col("vec_id").alias("query_id"), "vector", F.explode("parts").alias("part")).join(F.broadcast(blocks), "part")
    asked = asked.select("query_id", "vector", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    found = placed.groupBy("part", "block").cogroup(asked.groupBy("part", "block")).applyInArrow(
        _nearest_in_block(k), "query_id long, vec_id long, score double"
    )
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
