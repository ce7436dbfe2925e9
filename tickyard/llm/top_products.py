"""Exact search for the largest inner products.

Candidates are dealt into slices by descending length. A query first meets the
slice of the longest vectors, which gives it a score to beat. It then visits
only slices whose longest vector could beat that score (Cauchy-Schwarz), and
there the products grow over rotated components, those with most of the length
first: a pair is dropped once its partial sum and the product of the remaining
lengths stay below the score to beat. Remaining pairs get their exact product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickyard.llm.groups import checkpointed
from tickyard.llm.vectors import main_axes, matrix, usable

#: Vectors in a slice, queries in a block, and candidates multiplied at a time.
SLICE, BLOCK, STEP = 16_384, 1024, 2048
LARGEST = 2**63 - 1


def _exact(queries: np.ndarray, others: np.ndarray) -> list[int] | np.ndarray:
    """Products of paired rows of whole numbers, without rounding; beyond 64 bits the nearest 64-bit number."""
    most = np.abs(queries).max(initial=0) * np.abs(others).max(initial=0) * queries.shape[1]
    if most < 2**53:
        return np.einsum("ij,ij->i", queries, others).astype(np.int64)
    pairs = zip(queries.tolist(), others.tolist(), strict=True)
    return np.array([min(max(sum(int(x) * int(y) for x, y in zip(a, b, strict=True)), -LARGEST), LARGEST) for a, b in pairs], np.int64)


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` best pairs; ties go to the smaller id."""
    order = np.lexsort((ids, -score, query))
    begins = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - begins < k]


def _search(axes: np.ndarray, k: int):
    width, lead = len(axes), max(1, len(axes) // 4)

    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy(zero_copy_only=False).astype(bool)
        every, ids = matrix(table["vector"], width), table["id"].to_numpy()
        queries, query_ids, others, other_ids = every[asks], ids[asks], every[~asks], ids[~asks]
        beat = table["beat"].to_numpy(zero_copy_only=False)[asks].astype(float)
        beat[np.isnan(beat)] = -np.inf
        order = np.lexsort((other_ids, -np.einsum("ij,ij->i", others, others)))
        others, other_ids = others[order], other_ids[order]
        turned_q, turned = queries @ axes, others @ axes
        size_q, size = np.linalg.norm(queries, axis=1), np.linalg.norm(others, axis=1)
        rest_q, rest = np.linalg.norm(turned_q[:, lead:], axis=1), np.linalg.norm(turned[:, lead:], axis=1)
        found = [np.zeros(0, np.int64)] * 3
        for at in range(0, len(others), STEP):
            part = slice(at, at + STEP)
            slack = 1e-9 * (1 + size_q * size[at])
            open_ = np.flatnonzero(size_q * size[at] + slack >= beat)
            if not len(open_):
                break
            sums = turned_q[open_, :lead] @ turned[part, :lead].T
            q, c = np.nonzero(sums + np.outer(rest_q[open_], rest[part]) + slack[open_, None] >= beat[open_, None])
            full = np.empty(len(q))
            for i in range(0, len(q), 1 << 16):
                a, b = open_[q[i : i + (1 << 16)]], at + c[i : i + (1 << 16)]
                full[i : i + len(a)] = sums[q[i : i + len(a)], c[i : i + len(a)]] + np.einsum("ij,ij->i", turned_q[a, lead:], turned[b, lead:])
            q, c = open_[q], at + c
            near = (full + slack[q] >= beat[q]) & (query_ids[q] != other_ids[c])
            q, c, full = q[near], c[near], full[near]
            keep = _near_best(q, full, slack, k)
            q, c = q[keep], c[keep]
            found = [np.concatenate(x) for x in zip(found, (q, c, _exact(queries[q], others[c])), strict=True)]
            kept = _best(found[0], other_ids[found[1]], found[2], k)
            found = [x[kept] for x in found]
            numbers = np.bincount(found[0], minlength=len(queries))
            worst = np.full(len(queries), np.inf)
            np.minimum.at(worst, found[0], found[2])
            beat = np.where(numbers >= k, np.maximum(beat, worst), beat)
        return pa.table({"query_id": query_ids[found[0]], "vec_id": other_ids[found[1]], "score": found[2]})

    return run


def _near_best(query: np.ndarray, full: np.ndarray, slack: np.ndarray, k: int) -> np.ndarray:
    """Pairs that rounding may have kept out of their query's ``k`` best, or that belong there."""
    order = np.lexsort((-full, query))
    begins = np.searchsorted(query[order], query[order])
    last = np.minimum(begins + k - 1, np.searchsorted(query[order], query[order], side="right") - 1)
    return order[full[order] >= full[order][last] - 2 * slack[query[order]]]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``, except the query's own id.

    Both need ``id`` (long) and ``vector`` (array of whole numbers as doubles).
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id. Rows with a null id, or a vector that is null, empty or
    has null or non-finite components, take no part. Shorter vectors count as
    filled with zeros. Rows of ``vectors`` that repeat an id are found each on
    their own; of such ``queries``, the one with the smallest vector counts.
    Empty tables give an empty result.
    """
    valid = lambda rows: rows.where(F.col("id").isNotNull() & usable("vector")).select("id", "vector")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = checkpointed(valid(vectors).withColumn("length", F.sqrt(length)))
    asked = valid(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = checkpointed(asked.withColumn("length", F.sqrt(length)))
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    asking, wider = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 1, wider or 1)
    search = _search(main_axes(rows, "vector", width), k)
    slices, blocks = -(-count // SLICE) or 1, -(-asking // BLOCK) or 1

    dealt = rows.repartitionByRange(slices, F.desc("length"), "id").withColumn("slice", F.spark_partition_id())
    dealt = checkpointed(dealt.withColumn("asks", F.lit(False)).withColumn("beat", F.lit(None).cast("double")))
    asked = asked.withColumns({"asks": F.lit(True), "block": F.pmod(F.xxhash64("id"), F.lit(blocks))})
    columns = ["id", "vector", "asks", "beat", "block", "slice"]
    every_block = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    to_blocks = lambda part: part.withColumn("block", F.explode(every_block)).select(columns)
    kind = "query_id long, vec_id long, score long"

    head = asked.withColumns({"beat": F.lit(None).cast("double"), "slice": F.lit(0)}).select(columns)
    first = head.union(to_blocks(dealt.where("slice = 0"))).groupBy("slice", "block").applyInArrow(search, kind)
    first = checkpointed(first)
    beat = first.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n"), F.min("score").alias("least"))
    beat = beat.select("id", F.when(F.col("n") >= k, F.col("least").cast("double")).alias("beat"))

    ends = dealt.where("slice > 0").groupBy("slice").agg(F.max("length").alias("longest"))
    ends = ends.withColumn("block", F.explode(every_block))
    open_ = asked.join(beat, "id", "left").join(ends, "block")
    open_ = open_.where(F.col("beat").isNull() | (F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("beat")))
    later = open_.select(columns).union(to_blocks(dealt.where("slice > 0"))).groupBy("slice", "block").applyInArrow(search, kind)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.union(later).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding of ``folder``, the ten others with the largest product after rounding to 1/1024."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    rows = rows.where(usable("embedding")).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return top_products(rows, rows.where("id % 100 = 0"))
