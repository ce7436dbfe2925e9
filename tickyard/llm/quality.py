"""Text quality scores: random Fourier features, ridge regression and isotonic calibration.

Every text is described by a few statistics of its letters and words. Random
cosines of the standardised statistics approximate a Gaussian kernel; a ridge
regression on them is fitted from normal equations that each task sums over its
own rows; and an isotonic step turns its values into probabilities on rows that
the regression has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.llm.groups import checkpointed
from tickyard.llm.shingles import hashed_words, text_buffers

#: Random cosines, the width of the kernel in standard deviations, the ridge and the bins of the calibration.
COSINES, WIDTH, RIDGE, BINS = 256, 4.0, 1.0, 1000
#: A document is good from this score on.
ACCEPTED = 0.3

_UPPER, _LOWER, _DIGIT, _LINE, _STOP, _BAR, _MARK, _OTHER = range(8)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[0x21:0x7F] = _MARK
_KIND[0x41:0x5B], _KIND[0x61:0x7B], _KIND[0x30:0x3A] = _UPPER, _LOWER, _DIGIT
_KIND[0x0A], _KIND[0x7C] = _LINE, _BAR
_KIND[[0x2C, 0x2E]] = _STOP
STATISTICS = 12


def _describe(column: pa.Array) -> np.ndarray:
    """Statistics of each text; null counts as empty, and an empty text has zeros."""
    data, offsets = text_buffers(column)
    out = np.zeros((len(column), STATISTICS))
    for first, last, words, counts in hashed_words(column):
        length = np.diff(offsets[first : last + 1])
        some, spans = length > 0, offsets[first:last] - offsets[first]
        kinds = _KIND[data[offsets[first] : offsets[last]]]
        rows = out[first:last]
        if len(kinds):
            for kind in range(_OTHER):
                rows[some, kind] = np.add.reduceat(kinds == kind, spans[some], dtype=np.int64) / length[some]
        ends = np.cumsum(counts)
        for row, (a, b) in enumerate(zip((ends - counts).tolist(), ends.tolist(), strict=True)):
            if b > a:
                own = words[a:b]
                rows[row, 7] = np.count_nonzero(own[1:] == own[:-1]) / (b - a)
                own.sort()
                rows[row, 8] = (1 + np.count_nonzero(own[1:] != own[:-1])) / (b - a)
        rows[:, 9] = length / np.maximum(counts, 1)
        rows[:, 10], rows[:, 11] = np.log1p(counts), np.log1p(length * rows[:, _LINE])
    return out


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics`` (array of doubles) of ``text``; a column of that name is replaced."""
    docs = docs.drop("statistics")
    column = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _describe(batch.column(column))
            ends = np.arange(0, found.size + 1, STATISTICS, dtype=np.int32)
            yield batch.append_column("statistics", pa.ListArray.from_arrays(ends, found.ravel()))

    return docs.mapInArrow(run, docs.select("*", F.array(F.lit(0.0)).alias("statistics")).schema)


class Model(NamedTuple):
    """What scoring needs; its size does not depend on the data."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    chances: np.ndarray

    def cosines(self, statistics: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(7)
        turns = random.normal(size=(STATISTICS, COSINES)) / WIDTH
        waves = np.cos(np.clip((statistics - self.mean) / self.scale, -8, 8) @ turns + random.uniform(0, 2 * np.pi, COSINES))
        return np.column_stack([waves * np.sqrt(2 / COSINES), np.ones(len(waves))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.cosines(statistics) @ self.weights, -1, 2)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.values, self.chances)


def _matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    column = batch["statistics"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def _normal_equations(rows: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The sums of products of all cosines with each other and with the label."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((COSINES + 1, COSINES + 2))
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                x = model.cosines(_matrix(part))
                total += x.T @ np.column_stack([x, part["quality"].to_numpy()])
        yield pa.record_batch({"line": np.arange(len(total)), "sums": pa.array([x.tobytes() for x in total], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(x.as_py()) for x in table["sums"])
        return pa.table({"line": table["line"][:1], "sums": pa.array([sums.tobytes()], pa.binary())})

    kind = "line long, sums binary"
    lines = rows.mapInArrow(partial, kind).groupBy("line").applyInArrow(add, kind).collect()
    total = np.zeros((COSINES + 1, COSINES + 2))
    for line, sums in lines:
        total[line] = np.frombuffer(sums)
    return total[:, :-1], total[:, -1]


def _isotonic(good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The non-decreasing shares that are closest to ``good / count``."""
    blocks: list[list[float]] = []
    for g, n in zip(good.tolist(), count.tolist(), strict=True):
        blocks.append([g, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.concatenate([np.full(int(k), g / n) for g, n, k in blocks])


def fold(doc_id: str = "doc_id") -> Column:
    """A fixed fifth (0 to 4) of all documents, by a checksum of the id's digits."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def fit_quality(described: DataFrame, labels: DataFrame) -> Model:
    """Fit on documents with ``statistics`` and their ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Documents of fold 0 are never used; fold 1 calibrates, the rest trains.
    Null labels are ignored. Without usable labels every score is 0.5.
    """
    known = described.select("doc_id", "statistics").join(labels.select("doc_id", F.col("quality").cast("double")), "doc_id")
    known = checkpointed(known.where("quality is not null").withColumn("fold", fold()).where("fold > 0"))
    each = [f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]
    found = np.array([x if x is not None else 0.0 for x in known.agg(*each).first()])
    mean, scale = found[:STATISTICS], np.maximum(found[STATISTICS:], 1e-6)
    blank = Model(mean, scale, np.zeros(COSINES + 1), np.array([0.0]), np.array([0.5]))
    products, sums = _normal_equations(known.where("fold > 1"), blank)
    fitted = blank._replace(weights=np.linalg.solve(products + RIDGE * np.eye(len(sums)), sums))

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.floor((fitted.raw(_matrix(batch)) + 1) / 3 * BINS).astype(np.int64)
            yield pa.record_batch({"bin": bins, "quality": batch["quality"]})

    bins = known.where("fold = 1").mapInArrow(binned, "bin long, quality double")
    bins = sorted(bins.groupBy("bin").agg(F.sum("quality"), F.count("*")).collect())
    if not bins:
        return fitted
    at, good, count = np.array(bins, dtype=float).T
    return fitted._replace(values=(at + 0.5) / BINS * 3 - 1, chances=_isotonic(good, count))


def with_scores(described: DataFrame, model: Model) -> DataFrame:
    """Replace ``statistics`` by ``score`` (0 to 1, higher is better)."""
    described = described.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.clip(model.score(_matrix(batch)), 0, 1) if len(batch) else np.zeros(0)
            yield batch.drop_columns(["statistics"]).append_column("score", pa.array(scores))

    return described.mapInArrow(run, described.drop("statistics").select("*", F.lit(0.0).alias("score")).schema)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``ACCEPTED``, with their own columns."""
    model = fit_quality(with_statistics(docs.select("doc_id", "text")), labels)
    column = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(_describe(batch.column(column))) >= ACCEPTED)) if len(batch) else batch

    return docs.mapInArrow(run, docs.schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``folder``, learning from its labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    described = checkpointed(with_statistics(docs).drop("text"))
    model = fit_quality(described, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_scores(described, model).select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )
