"""Near-duplicate vectors among those with the same label.

Vectors are scaled to length 1 and turned to their main axes. Two of them with a
cosine of at least ``c`` are at most ``sqrt(2 - 2c)`` apart on every axis, so
they lie in the same or in adjacent strips of that width along the first axis.
Tiles of a strip compare leading components first, bound the rest by the product
of the remaining lengths, and finish only pairs that can still reach ``c``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.llm.components import connected_components
from tickyard.llm.groups import Forest, checkpointed, in_cells, whole_groups, with_parts
from tickyard.llm.vectors import main_axes, matrix, usable

#: Vectors of a strip that a task takes as one part, and rows compared at a time.
PART, STEP = 4096, 512


def _strips(axes: np.ndarray, width: float, columns: list[str]):
    first = axes[:, 0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["vector"], len(axes))
            strip = np.floor((x @ first) / np.linalg.norm(x, axis=1) / width).astype(np.int64)
            yield batch.select(columns).append_column("strip", pa.array(strip))

    return run


def _compare(axes: np.ndarray, least: float):
    lead = max(1, len(axes) // 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in whole_groups(batches, ["label", "strip", "low", "high"]):
            ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
            part, guest = table["part"].to_numpy(), table["guest"].to_numpy(zero_copy_only=False).astype(bool)
            split = table["low"].to_numpy() != table["high"].to_numpy()
            x = matrix(table["vector"], len(axes))
            x /= np.linalg.norm(x, axis=1)[:, None]
            turned = x @ axes
            rest = np.linalg.norm(turned[:, lead:], axis=1)
            forest, links = Forest(ids), np.zeros(len(ids), np.int64)
            for a, b in zip(begins, np.append(begins[1:], len(table)), strict=True):
                for at in range(a, b, STEP):
                    rows = np.arange(at, min(at + STEP, b))
                    sums = turned[rows, :lead] @ turned[at:b, :lead].T
                    i, j = np.nonzero(sums + np.outer(rest[rows], rest[at:b]) >= least - 1e-9)
                    i, j = i + at, j + at
                    use = (i < j) & ~(guest[i] & guest[j]) & (~split[i] | (part[i] != part[j]))
                    i, j = i[use], j[use]
                    for n in range(0, len(i), 1 << 16):
                        p, q = i[n : n + (1 << 16)], j[n : n + (1 << 16)]
                        near = np.einsum("ij,ij->i", x[p], x[q]) >= least
                        p, q = p[near], q[near]
                        np.add.at(links, p, copies[q])
                        np.add.at(links, q, copies[p])
                        new = forest.apart(p, q)
                        forest.join(p[new], q[new])
            some = links > 0
            joined = forest.batch()
            yield pa.record_batch({"a": ids[some], "b": pa.nulls(some.sum(), pa.int64()), "links": links[some]})
            yield pa.record_batch({"a": joined["a"], "b": joined["b"], "links": np.zeros(len(joined), np.int64)})

    return run


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    ``vectors`` needs ``vec_id`` (long), ``embedding`` (array of numbers) and
    ``label``. Returns one row per vector: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest vec_id reachable
    over links, its own included) and ``kept`` (it is that smallest). Vectors
    that are null, empty, zero or hold null or non-finite components, and those
    without a label, link with nothing. Shorter vectors count as filled with
    zeros. Equal vectors are compared once, as one with copies.
    """
    rows = vectors.select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double")).alias("vector"))
    linkable = usable("vector") & F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
    key = F.when(linkable, F.xxhash64("vector"))
    rows = rows.withColumn("key", key)
    same = ["label", "key", "vector"]
    distinct = rows.where("key is not null").groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = checkpointed(distinct)
    width = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    scaled = distinct.select(F.transform("vector", lambda x: x / F.sqrt(F.aggregate("vector", F.lit(0.0), lambda t, y: t + y * y))).alias("vector"))
    axes = main_axes(scaled, "vector", width)

    columns = ["id", "label", "vector", "copies"]
    schema = distinct.select(*columns, F.lit(0).cast("long").alias("strip")).schema
    homes = distinct.select(columns).mapInArrow(_strips(axes, float(np.sqrt(2 - 2 * least)) * (1 + 1e-9), columns), schema)
    placed = homes.withColumn("guest", F.explode(F.array(F.lit(False), F.lit(True))))
    placed = placed.withColumn("strip", F.col("strip") - F.col("guest").cast("long"))
    cells = in_cells(with_parts(placed, ["label", "strip"], "id", PART), ["label", "strip"], ["id"])
    found = checkpointed(cells.mapInArrow(_compare(axes, least), "a long, b long, links long"))

    counts = found.where("links > 0").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    joined = connected_components(found.where("b is not null").select("a", "b"))
    known = distinct.join(counts, "id", "left").join(joined, "id", "left")
    known = known.select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return (
        rows.join(known, same, "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link the embeddings of ``folder`` with equal labels and a cosine of 0.98 or more."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
