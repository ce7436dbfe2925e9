"""Shared steps of jobs on tables of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors with components that are all present and finite."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, number), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def main_axes(rows: DataFrame, vector: str, width: int) -> np.ndarray:
    """Orthogonal directions (as columns) by how much of the vectors' length they hold, largest first.

    Tasks sum products of components; what comes together is ``width`` rows of ``width`` numbers.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = matrix(batch[vector], width)
            total += x.T @ x
        yield pa.record_batch({"line": np.arange(width), "sums": pa.array([x.tobytes() for x in total], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(x.as_py()) for x in table["sums"])
        return pa.table({"line": table["line"][:1], "sums": pa.array([sums.tobytes()], pa.binary())})

    kind = "line long, sums binary"
    total = np.zeros((width, width))
    for line, sums in rows.select(vector).mapInArrow(partial, kind).groupBy("line").applyInArrow(add, kind).collect():
        total[line] = np.frombuffer(sums)
    return np.ascontiguousarray(np.linalg.eigh(total)[1][:, ::-1])
