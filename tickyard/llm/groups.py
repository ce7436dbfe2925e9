"""Work on all pairs inside groups of any size, in pieces that fit a task.

A group with more than ``most`` rows is divided into parts by a hash of its
rows' ids, and every two parts meet in a cell of their own. A task then sees at
most two parts at a time, however large the group is, and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.session import shared_dir

#: A table of at most so many rows of a few numbers is sent to every task.
BROADCAST_ROWS = 100_000


def checkpointed(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into the shared checkpoint folder, so that lost executors cost no history."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def small_side(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and marked for a broadcast only if they are counted to be few."""
    rows = checkpointed(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def with_parts(rows: DataFrame, keys: list[str], unit: str, most: int) -> DataFrame:
    """Add ``parts`` (how many parts the row's group has) and ``part`` (the row's own)."""
    large = rows.groupBy(*keys).count().where(F.col("count") > most)
    large = small_side(large.select(*keys, F.ceil(F.col("count") / most).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    return rows.join(large, keys, "left").withColumns({"parts": parts, "part": F.pmod(F.xxhash64(unit), parts).cast("int")})


def in_cells(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Send each row to the cells (``low``, ``high``) where its part meets the parts of its group, sorted by cell."""
    met = rows.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = met.withColumns({"low": F.least("part", "met"), "high": F.greatest("part", "met")}).drop("met", "parts")
    return cells.repartition(*keys, "low", "high").sortWithinPartitions(*keys, "low", "high", *order)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 4096) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches as tables of complete groups of about ``rows`` rows or one group, with the rows at which groups begin."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        for at in range(0, len(batch), rows):
            held.append(batch.slice(at, rows))
            count += len(held[-1])
            if count < rows:
                continue
            table = pa.Table.from_batches(held)
            begins = _begins(table, keys)
            if begins[-1]:
                yield table.slice(0, begins[-1]), begins[:-1]
            held = table.slice(begins[-1]).to_batches()
            count = len(table) - int(begins[-1])
    if count:
        table = pa.Table.from_batches(held)
        yield table, _begins(table, keys)


def _begins(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(len(table), dtype=bool)
    new[0] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


class Forest:
    """Sets of joined ids; it keeps only links that join two sets, so n ids never give more than n - 1 links."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.node = np.unique(ids, return_inverse=True)
        self.root = np.arange(len(self.ids))
        self.links: list[tuple[int, int]] = []

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which of the pairs of rows are not joined yet."""
        return self.root[self.node[left]] != self.root[self.node[right]]

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        root, before = self.root, len(self.links)
        for a, b in zip(self.node[left].tolist(), self.node[right].tolist(), strict=True):
            x, y = a, b
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                self.links.append((a, b))
        if len(self.links) > before:
            while (root[root] != root).any():
                root[:] = root[root]

    def batch(self) -> pa.RecordBatch:
        ends = np.array(self.links, dtype=np.int64).reshape(-1, 2)
        return pa.record_batch({"a": self.ids[ends[:, 0]], "b": self.ids[ends[:, 1]]})
