"""Mix sources to target weights by pivotal dependent rounding.

A source's target is a number of words; each of its documents should be taken
``target / size of the source`` times. The whole part of that rate is taken at
once. For the fraction, documents meet in pairs and one hands words to the other,
in a random direction that leaves each one's expected share unchanged, until one
of the two is fully in or out. The words of a source stay the same in every
step, so only the very last document is rounded. Documents are paired in groups
of bounded size, whose remainders meet in the next level of a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickyard.llm.groups import checkpointed, small_side, whole_groups

#: No document is taken more often than this.
MOST_COPIES = 3
#: Documents paired in one group, and groups whose remainders meet in the next level.
GROUP, FAN = 20_000, 64

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """The words to take from each source, given ``source`` and ``size`` rows.

    Sources weigh 1, 2, 3 and again, by code point with null last. Together they
    keep all words; none takes more than ``MOST_COPIES`` times its own, and what
    it leaves is shared by weight among the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = sources.withColumn("place", place).withColumn("weight", (F.col("place") - 1) % 3 + 1)
    # With sources in the order in which they fill up, the words for each unit of weight
    # are the largest quotient of the words and the weight left after the first k sources.
    full = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    everything, before = Window.partitionBy(), full.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - MOST_COPIES * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    sources = sources.withColumn("quotient", left / weight).withColumn("level", F.max("quotient").over(everything))
    target = F.least(F.col("level") * F.col("weight"), (MOST_COPIES * F.col("source_size")).cast("double"))
    return sources.select("source", "place", "source_size", "rows", target.alias("target"))


def _settle(words: list[int], share: list[float], random: np.random.Generator) -> int:
    """Round shares to 0 or 1 in pairs, in place; returns the one left between them, or -1."""
    held, draws = -1, random.random(len(words)).tolist()
    for i, draw in enumerate(draws):
        if not words[i]:
            share[i] = 0.0
        if not 0 < share[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b = words[held], words[i]
        gain = min((1 - share[held]) * a, share[i] * b)
        loss = min(share[held] * a, (1 - share[i]) * b)
        moved = gain if draw * (gain + loss) < loss else -loss
        share[held] += moved / a
        share[i] -= moved / b
        for x in (held, i):
            if min(share[x], 1 - share[x]) < 1e-9:
                share[x] = float(round(share[x]))
        if 0 < share[i] < 1:
            held = i
        elif not 0 < share[held] < 1:
            held = -1
    return held


def _level(depth: int, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in whole_groups(batches, ["place", "bucket"]):
            words, share = table["words"].to_pylist(), table["share"].to_pylist()
            places, buckets = table["place"].to_pylist(), table["bucket"].to_pylist()
            for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(table)], strict=True):
                part = share[a:b]
                held = _settle(words[a:b], part, np.random.default_rng([depth, places[a], buckets[a]]))
                if last and held >= 0:
                    part[held] = float(part[held] >= 0.5)
                share[a:b] = part
            table = table.set_column(table.column_names.index("share"), "share", pa.array(share, pa.float64()))
            yield from table.to_batches()

    return run


def mix(docs: DataFrame) -> DataFrame:
    """Decide how often each document is taken.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns ``doc_id``,
    ``source``, ``size`` (words), ``repeats`` (equal rows of these three, which
    are decided together), ``source_size``, ``target`` (words of the source to
    take) and ``copies``. Null and empty texts have no words and are not taken;
    a null source is one of its own. Equal input gives equal results on any cluster.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    units = docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source", "size").agg(F.count("*").alias("repeats"))
    units = checkpointed(units.withColumn("words", F.col("size") * F.col("repeats")))
    targets = small_side(source_targets(units.select("source", F.col("words").alias("size"))))
    rows = units.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumns({"whole": F.floor(rate), "share": rate - F.floor(rate)})
    groups = F.ceil(F.col("rows") / GROUP)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), groups)).drop("rows")

    most = targets.agg(F.ceil(F.max("rows") / GROUP)).first()[0] or 1
    done, depth = [], 0
    while True:
        last = most <= 1
        order = ["place", "bucket", F.desc("words"), "doc_id", "size"]
        dealt = rows.repartition("place", "bucket").sortWithinPartitions(*order)
        rows = checkpointed(dealt.mapInArrow(_level(depth, last), rows.schema))
        if last:
            done.append(rows)
            break
        done.append(rows.where("share in (0, 1)"))
        rows = rows.where("share not in (0, 1)").withColumn("bucket", F.floor(F.col("bucket") / FAN))
        most, depth = -(-most // FAN), depth + 1
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    copies = (F.col("whole") + F.col("share")).cast("int")
    return out.select("doc_id", "source", "size", "repeats", "source_size", "target", F.when(F.col("size") > 0, copies).otherwise(0).alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with their own columns."""
    taken = mix(docs).where("copies > 0").select(F.struct("doc_id", "source", "size").alias("unit"), "copies")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", "source", size.alias("size")).alias("unit"))
    repeated = rows.join(taken, "unit").select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("row.*")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``folder``, its words and the words that the mix takes from it."""
    units = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    rows = units.withColumn("each", F.explode(F.sequence(F.lit(1).cast("long"), "repeats")))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
