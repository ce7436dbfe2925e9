"""Near-duplicate documents by MinHash signatures, an inverted join on signature coordinates, and exact confirmation.

1. Every text becomes its set of word shingles and a signature of the set: for
   each coordinate, the smallest value of one random order of shingles. Two
   sets agree in a coordinate with a probability equal to their similarity.
2. Documents with equal sets form one class; only classes are compared.
3. Classes are posted under (coordinate, value) pairs. A pair must agree in
   ``agreements`` coordinates, so it must already meet in a prefix of
   ``coordinates - agreements + 1`` of them; only that prefix is posted. Pairs
   that are joined already, or whose set sizes rule out the similarity, are skipped.
4. Classes joined in this way form candidate groups. Their full sets are
   compared exactly, and connected components of the confirmed links result.

Lists and groups of any size are divided into cells (``groups``), and a cell
reports only links that join something new, never all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.llm.components import connected_components
from tickyard.llm.groups import Forest, checkpointed, in_cells, whole_groups, with_parts
from tickyard.llm.shingles import mix, shingle_sets

COORDINATES = 32
#: A link at the least similarity is missed with at most this probability.
MISS = 2e-5
#: Classes of one list, and of one candidate group, that a task takes as one part.
LIST_PART, GROUP_PART = 4096, 768
#: Columns of the dense membership matrix counted at a time.
COLUMNS = 4096

_SALTS = mix(np.arange(101, 101 + COORDINATES, dtype=np.uint64))


def agreements(percent: int) -> int:
    """The most coordinates that can be required of pairs without missing links."""
    p, missed, count = percent / 100, 0.0, 0
    while count < COORDINATES:
        missed += math.comb(COORDINATES, count) * p**count * (1 - p) ** (COORDINATES - count)
        if missed > MISS:
            break
        count += 1
    return max(count, 1)


def _signatures(width: int, prefix: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, values, sizes in shingle_sets(batch["text"], width):
                rows, some = last - first, sizes > 0
                starts = (np.cumsum(sizes) - sizes)[some]
                low = np.zeros((rows, COORDINATES), np.uint64)
                sums = np.zeros((rows, 2), np.uint64)
                if len(starts):
                    for k, salt in enumerate(_SALTS):
                        low[some, k] = np.minimum.reduceat((values ^ salt) * (salt | np.uint64(1)), starts)
                    sums[some, 0] = np.add.reduceat(values, starts)
                    sums[some, 1] = np.add.reduceat(mix(values), starts)
                keys = mix(low[:, :prefix] + _SALTS[:prefix]).view(np.int64)
                marks = np.ascontiguousarray((low >> np.uint64(40)).astype(np.uint16))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(first, rows),
                        "n_shingles": pa.array(sizes.astype(np.int64)),
                        "set_a": pa.array(sums[:, 0].view(np.int64)),
                        "set_b": pa.array(sums[:, 1].view(np.int64)),
                        "marks": pa.array([x.tobytes() for x in marks], pa.binary()),
                        "keys": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, prefix, dtype=np.int32), keys.ravel()),
                    }
                )

    return run


def _candidates(percent: int, needed: int):
    """Links between classes of one list that agree in ``needed`` coordinates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in whole_groups(batches, ["key", "low", "high"], 1 << 16):
            sizes = np.diff(np.append(begins, len(table)))
            group = np.repeat(np.arange(len(begins)), sizes)
            keep = np.flatnonzero(np.repeat(sizes > 1, sizes))
            if not len(keep):
                continue
            table, group = table.take(pa.array(keep)), group[keep]
            n, part, split = (table[c].to_numpy() for c in ("n_shingles", "part", "high"))
            split = split != table["low"].to_numpy()
            marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint16).reshape(-1, COORDINATES)
            forest, at, lag = Forest(table["class"].to_numpy()), np.arange(len(table)), 1
            while True:
                at = at[: np.searchsorted(at, len(table) - lag)]
                at = at[(group[at] == group[at + lag]) & (100 * n[at] >= percent * n[at + lag])]  # sorted by size
                if not len(at):
                    break
                pairs = at[forest.apart(at, at + lag)]
                pairs = pairs[~split[pairs] | (part[pairs] != part[pairs + lag])]
                pairs = pairs[(marks[pairs] == marks[pairs + lag]).sum(axis=1) >= needed]
                forest.join(pairs, pairs + lag)
                lag += 1
            yield forest.batch()

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, values, sizes in shingle_sets(batch["text"], width):
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                sets = [values[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                same = [int(x.sum(dtype=np.uint64).view(np.int64)) for x in sets]
                out = batch.slice(first, last - first).drop_columns(["text"])
                out = out.append_column("set", pa.array([x.tobytes() for x in sets], pa.binary()))
                yield out.filter(pa.array(np.array(same) == out["set_a"].to_numpy()))

    return run


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    new = np.cumsum(count > 1) - 1
    twice = count[column] > 1
    owner, column = owner[twice], new[column[twice]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        members = np.zeros((len(sets), COLUMNS), np.float32)
        members[owner[a:b], column[a:b] - first] = 1
        total += members @ members.T
    return total.astype(np.int64)


def _confirmed(percent: int):
    """Links of one candidate group whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in whole_groups(batches, ["group", "low", "high"], 256):
            forest = Forest(table["class"].to_numpy())
            sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["set"]]
            n = np.array([len(x) for x in sets])
            for a, b in zip(begins, np.append(begins[1:], len(table)), strict=True):
                if b - a > 1:
                    shared = _shared(sets[a:b])
                    left, right = np.nonzero(np.triu(100 * shared >= percent * (n[a:b, None] + n[None, a:b] - shared), 1))
                    for i in range(0, len(left), 4096):
                        x, y = a + left[i : i + 4096], a + right[i : i + 4096]
                        new = forest.apart(x, y)
                        forest.join(x[new], y[new])
            yield forest.batch()

    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id reachable over links, its own included) and ``kept``
    (it is that smallest). Null, empty and blank texts link with nothing. Texts
    shorter than ``width`` words count as one shingle. Rows that repeat an id
    are returned as often; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    needed = agreements(percent)
    schema = "doc_id long, n_shingles long, set_a long, set_b long, marks binary, keys array<long>"
    signed = checkpointed(docs.mapInArrow(_signatures(width, COORDINATES - needed + 1), schema))
    same = ["set_a", "set_b", "n_shingles"]
    classes = checkpointed(
        signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class"), F.first("marks").alias("marks"), F.first("keys").alias("keys"))
    )

    posted = with_parts(classes.select("class", "n_shingles", "marks", F.explode("keys").alias("key")), ["key"], "class", LIST_PART)
    candidates = in_cells(posted, ["key"], ["n_shingles", "class"]).mapInArrow(_candidates(percent, needed), "a long, b long")
    groups = connected_components(candidates).select(F.col("id").alias("class"), F.col("component").alias("group"))

    members = with_parts(groups.join(classes.select("class", "set_a"), "class"), ["group"], "class", GROUP_PART)
    texts = docs.join(members.withColumnRenamed("class", "doc_id"), "doc_id").withColumnRenamed("doc_id", "class")
    texts = texts.select("text", "class", "group", "set_a", "parts", "part")
    sets = texts.mapInArrow(_sets(width), "class long, group long, set_a long, parts int, part int, set binary")
    links = in_cells(sets.drop("set_a"), ["group"], ["class"]).mapInArrow(_confirmed(percent), "a long, b long")

    found = connected_components(links).select(F.col("id").alias("class"), "component")
    lowest = classes.select(*same, "class").join(found, "class", "left").select(*same, F.coalesce("component", "class").alias("component"))
    return (
        signed.select("doc_id", *same)
        .join(lowest, same, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def three_word_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents of ``folder`` that share at least 85% of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=85)


def distinct_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, one for each group, with their own columns.

    Of rows that repeat an id, one stays.
    """
    kept = near_duplicates(docs, width, percent).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
