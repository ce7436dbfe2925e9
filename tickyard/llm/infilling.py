"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut at two of its line ends, and its middle moves to the end, behind
marks that say which part follows. One match of the whole text against repeated
lines keeps the end of every repetition, which gives the number of lines and
both cuts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from struct import unpack

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that are rearranged, and percent of those that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 100, 50
#: Rows whose texts are held together.
ROWS = 256

# No repetition is ever tried in another way, so a text of any length is read once.
_LINES = regex.compile(r"([^\n]*+\n|[^\n]++)*+")


def _rearranged(name: object, text: str, seed: int, rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of lines, form, lengths of prefix and middle, and the new text."""
    ends = [0, *_LINES.fullmatch(text).ends(1)] if text else [0]
    one, two, changed, order = unpack(">4I", sha256(f"{seed}:{'' if name is None else name}".encode()).digest()[:16])
    if not text or changed % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends) - 1, "plain", None, None, text
    first, last = sorted((ends[one % len(ends)], ends[two % len(ends)]))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if order % 100 < suffix_first:
        return len(ends) - 1, "spm", first, last - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return len(ends) - 1, "psm", first, last - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def with_middles_last(docs: DataFrame, seed: int = 7, rate: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Add ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to each row; columns of these names are replaced.

    ``docs`` needs ``doc_id`` and ``text``. The cuts depend on the seed and the
    id alone, so equal rows stay equal and reruns agree; a null id counts as
    an empty one. ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix,
    middle) or plain: null texts (taken as empty), empty texts and texts that
    hold a mark stay as they are, without lengths.
    """
    kinds = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string"}
    docs = docs.drop(*kinds)
    name, column = docs.columns.index("doc_id"), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.slice(at, ROWS)
                texts = zip(rows.column(name).to_pylist(), rows.column(column).to_pylist(), strict=True)
                found = zip(*(_rearranged(key, text or "", seed, rate, suffix_first) for key, text in texts), strict=True)
                for (label, kind), values in zip(kinds.items(), found, strict=True):
                    rows = rows.append_column(label, pa.array(values, pa.string() if kind == "string" else pa.int64()))
                yield rows

    return docs.mapInArrow(run, docs.select("*", *(F.lit(None).cast(kind).alias(label) for label, kind in kinds.items())).schema)


def original(output: str = "output", form: str = "form") -> Column:
    """The text as it was before its parts changed places."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
        .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(F.col(output))
    )


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document of ``folder`` and put it back; per document its form, lengths and digests of both texts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return with_middles_last(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(original()).alias("restored_sha256"),
    )
