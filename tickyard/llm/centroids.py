"""Clusters of vectors around centroids, found by progressive search over Walsh-Hadamard coefficients.

The transform of whole numbers is exact and multiplies every squared distance by
the same factor. Its first coefficients describe the coarse shape of a vector.
Differences to all centroids are summed from coarse to fine, and a centroid is
given up as soon as its sum exceeds the whole distance to another one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.llm.groups import checkpointed
from tickyard.llm.vectors import matrix, usable

#: Coefficients after which centroids are given up.
STEPS = (4, 8, 16, 32)
#: Largest whole number of a component; beyond it, distances of 64 components would not fit into 64 bits.
LARGEST = 1 << 24
#: Vectors compared at a time.
ROWS = 4096


def walsh(vectors: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, with coefficients from coarse to fine; widths are powers of two."""
    width = vectors.shape[1]
    shape = np.ones((1, 1), np.int64)
    while len(shape) < width:
        shape = np.block([[shape, shape], [shape, -shape]])
    order = np.argsort(np.count_nonzero(np.diff(shape, axis=1), axis=1))  # by changes of sign
    out, half = vectors, 1
    while half < width:
        pairs = out.reshape(len(out), width // (2 * half), 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
        half *= 2
    return out[:, order]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number and the squared difference of each vector's nearest centroid, both given by their coefficients."""
    width = vectors.shape[1]
    lead = min(STEPS[0], width)
    sums = np.zeros((len(vectors), len(centroids)), np.int64)
    for k in range(lead):
        sums += np.square(vectors[:, k, None] - centroids[None, :, k])
    likely = centroids[np.argmin(sums, axis=1)]
    least = np.square(vectors - likely).sum(axis=1)
    row, centroid = np.nonzero(sums <= least[:, None])
    total = sums[row, centroid]
    for begin, end in zip(STEPS, (*STEPS[1:], width), strict=True):
        total += np.square(vectors[row, begin:end] - centroids[centroid, begin:end]).sum(axis=1)
        left = total <= least[row]
        row, centroid, total = row[left], centroid[left], total[left]
    order = np.lexsort((centroid, total, row))
    first = order[np.searchsorted(row[order], np.arange(len(vectors)))]
    return centroid[first], total[first]


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            rows = batch.slice(at, ROWS)
            yield rows, matrix(rows["coefficients"], width).astype(np.int64)


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down; centroids without vectors stay.

    Tasks sum their own vectors, and sums of sums meet by centroid, so one row a centroid reaches the driver.
    """
    width, coefficients = centroids.shape[1], walsh(centroids)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, vectors in _blocks(batches, width):
            own, _ = nearest(vectors, coefficients)
            total += (np.eye(len(centroids))[own].T @ vectors).astype(np.int64)
            count += np.bincount(own, minlength=len(count))
        some = np.flatnonzero(count)
        yield pa.record_batch({"centroid": some, "rows": count[some], "sums": pa.array(list(total[some]), pa.list_(pa.int64()))})

    sums = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width)]
    found = rows.mapInArrow(partial, "centroid long, rows long, sums array<long>").groupBy("centroid").agg(F.sum("rows"), *sums).collect()
    # The transform is its own inverse up to the factor ``width``; its lines are taken back to their first order.
    back, moved = walsh(np.eye(width, dtype=np.int64)).T.astype(object), centroids.copy()
    for centroid, count, *total in found:
        moved[centroid] = (np.array([int(x) for x in total], dtype=object) @ back) // (count * width)
    return moved


def cluster(vectors: DataFrame, centroids: np.ndarray, rounds: int = 5) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to its nearest centroid after moving the centroids ``rounds`` times.

    ``vectors`` needs ``vector`` (whole numbers as doubles, as many as a centroid
    has; a power of two) and keeps its other columns. Adds ``cluster`` (the
    centroid's number) and ``distance`` (squared Euclidean), and returns the final
    centroids as well; ties go to the smaller number. Components beyond
    ``LARGEST`` count as ``LARGEST``. Without centroids there are no rows.
    """
    width = centroids.shape[1]
    names = [name for name in vectors.columns if name not in ("vector", "coefficients", "cluster", "distance")]
    schema = vectors.select(*names, F.array(F.lit(0).cast("long")).alias("coefficients")).schema

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = walsh(np.clip(matrix(batch["vector"], width), -LARGEST, LARGEST).astype(np.int64))
            ends = np.arange(0, found.size + 1, width, dtype=np.int32)
            yield batch.select(names).append_column("coefficients", pa.ListArray.from_arrays(ends, found.ravel()))

    rows = checkpointed(vectors.select(*names, "vector").mapInArrow(transform, schema))
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids)
    coefficients = walsh(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _blocks(batches, width):
            if len(coefficients):
                own, distance = nearest(found, coefficients)
                yield batch.select(names).append_column("cluster", pa.array(own)).append_column("distance", pa.array(distance // width))

    added = [F.lit(0).cast("long").alias("cluster"), F.lit(0).cast("long").alias("distance")]
    return rows.mapInArrow(assign, rows.select(*names, *added).schema), centroids


def embedding_clusters(spark: SparkSession, folder: str, count: int = 40, width: int = 64, scale: int = 256) -> DataFrame:
    """Cluster the embeddings of ``folder`` after rounding down to 1/``scale``, from ``count`` centroids drawn by a digest of the ids.

    Returns each vector's cluster and squared distance, these distances summed over
    its cluster and over all vectors, and a digest of its centroid. Vectors of
    another width, or with null or non-finite components, take no part.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(usable("embedding") & (F.size("embedding") == width))
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    drawn = rows.orderBy(F.sha2(F.concat(F.lit("2:"), "vec_id").cast("binary"), 256).asc_nulls_last(), "vector").limit(count)
    start = np.array([row.vector for row in drawn.collect()], dtype=float).reshape(-1, width)
    found, centroids = cluster(rows, np.clip(start, -LARGEST, LARGEST).astype(np.int64))
    found = checkpointed(found)
    inertia = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()
    digest = {i: F.sha2(F.lit(",".join(map(str, x))).cast("binary"), 256) for i, x in enumerate(centroids.tolist())}
    most = 2**63 - 1
    each = {i: F.struct(F.lit(min(int(total), most)).cast("long").alias("inertia"), digest[i].alias("sha256")) for i, total in inertia}
    if not each:
        return found.select("*", *(F.lit(0).cast("long").alias(x) for x in ("cluster_inertia", "inertia")), F.lit("").alias("centroid_sha256"))
    about = F.create_map(*(part for i, value in each.items() for part in (F.lit(i).cast("long"), value)))[F.col("cluster")]
    total = F.lit(min(sum(int(x) for _, x in inertia), most)).cast("long")
    return found.select("vec_id", "cluster", "distance", about["inertia"].alias("cluster_inertia"), total.alias("inertia"), about["sha256"].alias("centroid_sha256"))
