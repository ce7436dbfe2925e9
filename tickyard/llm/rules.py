"""Quality rules: counts that documents must meet, and an isolation forest for what no single rule names.

Two fixed rules reject texts with too few words or too much repetition. For all
others, the counts behind the rules become rates, and random splits of these
rates isolate unusual documents after few steps. How short a path rejects a
document is read off labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.llm.groups import checkpointed
from tickyard.llm.quality import fold
from tickyard.llm.shingles import hashed_words, mix, text_buffers

#: Fewer words than this reject a text, and a larger share (percent) of words in repeated windows of so many words.
FEWEST_WORDS, MOST_REPEATED, WINDOW = 20, 30, 8
#: Trees of the forest, and splits on a path.
TREES, DEPTH = 128, 12
#: All documents of a tree weigh as much as so many; a part that weighs less than two of them is not split further.
WEIGHT = 256
#: A good document that is rejected weighs as much as so many bad ones that are kept, in shares of all such documents.
CARE = 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals", "n_letters"]
#: Rates that the forest splits.
RATES = 6

_CLASSES = np.zeros((5, 256), dtype=bool)  # begins a character of a word, symbol, mark, capital, letter
_CLASSES[0] = True
_CLASSES[0, [0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]] = False
_CLASSES[1, list(b"#*$%&|<>")] = True
_CLASSES[2, list(b"!?;:=/\\^~_@+(){}[]")] = True
_CLASSES[3, 0x41:0x5B] = True
_CLASSES[4] = _CLASSES[3] | np.roll(_CLASSES[3], 32)


def _repeated(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Words of each row that lie in a window of ``WINDOW`` words which the row holds twice or more."""
    out, most = np.zeros(len(counts), np.int64), len(words) - WINDOW + 1
    if most < 1:
        return out
    row = np.repeat(np.arange(len(counts)), counts)
    factors = mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)
    windows = mix(row[:most].astype(np.uint64))
    for k in range(WINDOW):
        windows += words[k : k + most] * factors[k]
    begins = np.flatnonzero(row[:most] == row[WINDOW - 1 :])
    order = begins[np.argsort(windows[begins], kind="stable")]
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    change = np.zeros(len(words) + 1, np.int64)
    change[again] += 1
    change[again + WINDOW] -= 1
    return np.bincount(row[np.cumsum(change[:-1]) > 0], minlength=len(counts))


def _count(column: pa.Array) -> np.ndarray:
    """The counts of each text, in the order of ``COUNTS``; null counts as empty."""
    data, offsets = text_buffers(column)
    out = np.zeros((len(column), len(COUNTS)), np.int64)
    for first, last, words, counts in hashed_words(column, fold=False):
        begin, end = offsets[first], offsets[last]
        rows, some = out[first:last], np.diff(offsets[first : last + 1]) > 0
        rows[:, 0], rows[:, 4] = counts, _repeated(words, counts)
        for place, kind in zip((1, 2, 6, 7, 8), _CLASSES, strict=True):
            if some.any():
                rows[some, place] = np.add.reduceat(kind[data[begin:end]], offsets[first:last][some] - begin, dtype=np.int64)
        for row in range(first, last):
            lines = list(filter(bytes.strip, data[offsets[row] : offsets[row + 1]].tobytes().split(b"\n")))
            out[row, 5], out[row, 3] = len(lines), len(lines) - len(set(lines))
    return out


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` (long) of the whole ``text`` of each row; columns of these names are replaced.

    Words stand between ASCII white space. A repeated line is one with a word that
    equals an earlier line of the text; all words of a repeated window count.
    Null and empty texts have zeros.
    """
    docs = docs.drop(*COUNTS)
    column = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, values in zip(COUNTS, _count(batch.column(column)).T, strict=True):
                batch = batch.append_column(name, pa.array(np.ascontiguousarray(values)))
            yield batch

    return docs.mapInArrow(run, docs.select("*", *(F.lit(0).cast("long").alias(name) for name in COUNTS)).schema)


def _rates(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Rates between 0 and 1: length of words, symbols, marks, capitals, repeated lines and repeated words."""
    words, chars, symbols, again, repeated, lines, marks, capitals, letters = (rows[name].to_numpy().astype(float) for name in COUNTS)
    per_word = [x / np.maximum(words, 1) for x in (symbols, marks, repeated)]
    others = [capitals / np.maximum(letters, 1), again / np.maximum(lines, 1)]
    return np.clip(np.column_stack([chars / np.maximum(words, 1) / 20, *map(np.sqrt, per_word + others)]), 0, 1)


class Forest(NamedTuple):
    """Random splits of the rates: of each tree, the splits level by level, and the length of the path to each part.

    A node tests ``rate < split``; node ``i`` goes on at ``2 * i + 1``, or the node after it if the rate is not less.
    """

    rate: np.ndarray
    split: np.ndarray
    length: np.ndarray
    shortest: float

    def parts(self, rates: np.ndarray) -> np.ndarray:
        """The part of every tree that each row falls into, numbered over all trees."""
        tree = np.arange(TREES)[None, :]
        node = np.zeros((len(rates), TREES), np.int64)
        for _ in range(DEPTH):
            at = tree * self.rate.shape[1] + node
            node = 2 * node + 1 + (np.take_along_axis(rates, self.rate.take(at), axis=1) >= self.split.take(at))
        return node - self.rate.shape[1] + (tree << DEPTH)

    def paths(self, rates: np.ndarray) -> np.ndarray:
        """The mean length of each row's paths, to three decimals."""
        pieces = [self.length.take(self.parts(rates[at : at + 1024])).mean(axis=1) for at in range(0, len(rates), 1024)]
        return np.round(np.concatenate([np.zeros(0), *pieces]), 3)


def _expected(n: int) -> float:
    """Mean length of the paths that random splits need to isolate each of ``n`` documents."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def random_splits(rates: int, seed: int = 7) -> Forest:
    """Trees whose splits fall anywhere in the range that a rate can take, not only where documents have values.

    So documents unlike all others soon stand alone. All paths are still of length 0.
    """
    random = np.random.default_rng(seed)
    low, high = np.zeros((TREES, 1, rates)), np.ones((TREES, 1, rates))
    chosen, splits = [], []
    for _ in range(DEPTH):
        rate = random.integers(rates, size=low.shape[:2])
        here = rate[..., None]
        split = random.uniform(np.take_along_axis(low, here, axis=2), np.take_along_axis(high, here, axis=2))
        less, more = high.copy(), low.copy()
        np.put_along_axis(less, here, split, axis=2)
        np.put_along_axis(more, here, split, axis=2)
        low, high = (np.stack(pair, axis=2).reshape(TREES, -1, rates) for pair in ((low, more), (less, high)))
        chosen.append(rate.astype(np.int8))
        splits.append(split[..., 0])
    return Forest(np.concatenate(chosen, axis=1), np.concatenate(splits, axis=1), np.zeros(TREES << DEPTH), 0.0)


def path_lengths(counts: np.ndarray) -> np.ndarray:
    """The length of the path to each part, from the number of documents in it.

    A path ends where too few documents are left to split. Where it ends with more,
    the length expected for isolating them is added.
    """
    counts = counts.reshape(TREES, -1)
    total = max(int(counts[0].sum()), 1)
    expected = [_expected(n) for n in range(WEIGHT + 1)]
    length = np.zeros(counts.shape)
    for depth in range(DEPTH, -1, -1):
        weight = counts.reshape(TREES, 1 << depth, -1).sum(axis=2) * (min(total, WEIGHT) / total)
        ends = np.repeat((weight < 2) | (depth == DEPTH), 1 << (DEPTH - depth), axis=1)
        here = np.repeat(depth + np.interp(weight, range(WEIGHT + 1), expected), 1 << (DEPTH - depth), axis=1)
        length = np.where(ends, here, length)
    return length.ravel()


def _documents_in_parts(rows: DataFrame, forest: Forest) -> np.ndarray:
    """How many of all ``rows`` fall into each part of each tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(TREES << DEPTH, np.int64)
        for batch in batches:
            rates = _rates(batch)
            for at in range(0, len(rates), 1024):
                counts += np.bincount(forest.parts(rates[at : at + 1024]).ravel(), minlength=len(counts))
        part = np.flatnonzero(counts)
        yield pa.record_batch({"part": part, "n": counts[part]})

    found = rows.select(*COUNTS).mapInArrow(run, "part long, n long").groupBy("part").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(TREES << DEPTH, np.int64)
    counts[found["part"].to_numpy()] = found["n"].to_numpy()
    return counts


def _shortest(lengths: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The length of paths that best divides good from bad documents, in the middle of a gap; 0 rejects none.

    ``good`` and ``bad`` count the documents of each of the ascending, different ``lengths``.
    """
    if not good.sum() or not bad.sum():
        return 0.0
    cuts = np.concatenate([[0.0], (lengths[1:] + lengths[:-1]) / 2])
    lost, caught = ((np.cumsum(x) - x) / x.sum() for x in (good, bad))
    return float(cuts[np.argmin(CARE * lost - caught)])


def fit_forest(counted: DataFrame, labels: DataFrame) -> Forest:
    """Fit on all rows with ``doc_id`` and ``COUNTS`` and their ``labels`` (``doc_id``, ``quality`` 0 or 1).

    The lengths of paths come from good documents that pass the fixed rules.
    Documents of fold 0 are never used; fold 1 gives the shortest path that is still
    ordinary, the rest the lengths. Without both kinds of labels nothing is unusual.
    """
    known = counted.select("doc_id", *COUNTS).where(~base_failed()).withColumn("fold", fold()).where("fold > 0")
    known = checkpointed(known.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id"))
    forest = random_splits(RATES)
    forest = forest._replace(length=path_lengths(_documents_in_parts(known.where("fold > 1 and quality = 1"), forest)))
    # Lengths have three decimals, so there are few different ones, however many documents.
    good = F.col("quality") == 1
    tried = with_paths(known.where("fold = 1"), forest).groupBy("path").agg(F.count_if(good).alias("good"), F.count_if(~good).alias("bad"))
    return forest._replace(shortest=_shortest(*(column.to_numpy() for column in tried.orderBy("path").toArrow().columns)))


def base_failed() -> Column:
    """Whether the fixed rules reject a row with ``COUNTS``."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def with_paths(counted: DataFrame, forest: Forest) -> DataFrame:
    """Add ``path`` (double), the mean length of a row's paths, to rows with ``COUNTS``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("path", pa.array(forest.paths(_rates(batch))))

    return counted.mapInArrow(run, counted.select("*", F.lit(0.0).alias("path")).schema)


def with_verdicts(counted: DataFrame, forest: Forest) -> DataFrame:
    """Add ``path`` (double), ``base_failed`` and ``kept`` (boolean) to rows with ``COUNTS``; columns of these names are replaced."""
    rows = with_paths(counted.drop("path", "base_failed", "kept"), forest)
    return rows.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & (F.col("path") >= forest.shortest))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict of every document of ``folder``, with what is ordinary learned from its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = checkpointed(with_counts(docs).drop("text"))
    forest = fit_forest(counted, spark.read.parquet(f"{folder}/labels.parquet"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return with_verdicts(counted, forest).select("doc_id", *counts, "base_failed", "kept", "path")
