"""Format reply trees as conversations for training, and read them back.

Messages name the message that they answer. Iterative self-joins let every
message jump twice as far towards its root each round, so a tree's depth costs
only its logarithm in rounds. Leaves are ranked by the score of their branch,
and each chosen path from root to leaf becomes one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickyard.llm.groups import checkpointed

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
#: Stands for a line break in a role.
BREAK = "<|br|>"
#: Strings that steer common chat templates: inside a text, a backslash goes behind their first letter,
#: and one more where texts already have them there, so that the change can be undone.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>>)"
_PLAIN, _ESCAPED = rf"([<\[])(\\*){_CONTROL}", rf"([<\[])\\(\\*){_CONTROL}"
_UNESCAPE = re.compile(_ESCAPED)


def chosen_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of every tree, as rows ``tree``, ``leaf``, ``depth`` (root: 1) and ``message``.

    ``messages`` needs ``tree``, ``message`` and ``parent`` (long) and ``score``
    (double; null: 0). A branch's score is the sum over its messages; ties go to
    the smaller leaf. A message whose parent is null or missing is a root.
    Messages that answer each other in a circle have no root and are left out.
    """
    rows = messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("total"))
    present = rows.select("tree", F.col("message").alias("parent"), F.lit(True).alias("there")).distinct()
    rows = rows.join(present, ["tree", "parent"], "left").withColumn("up", F.when(F.col("there"), F.col("parent")))
    rows = checkpointed(rows.select("tree", "message", "up", "total", F.lit(1).cast("long").alias("depth")))
    leaves = rows.join(rows.select("tree", F.col("up").alias("message")), ["tree", "message"], "left_anti").select("tree", "message")

    jumps, most = [], rows.count()
    moving = rows.where("up is not null")
    while 2 ** len(jumps) <= most and not moving.isEmpty():
        jumps.append(moving.select("tree", "message", "up"))
        steps = rows.select("tree", F.col("message").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("depth").alias("further"))
        moved = moving.join(steps, ["tree", "up"])
        moved = moved.select("tree", "message", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("depth") + F.col("further")).alias("depth"))
        rows = checkpointed(rows.where("up is null").union(moved))
        moving = rows.where("up is not null")

    order = Window.partitionBy("tree").orderBy(F.desc("total"), "message")
    paths = rows.where("up is null").join(leaves, ["tree", "message"]).withColumn("place", F.row_number().over(order))
    paths = paths.where(F.col("place") <= branches).select("tree", F.col("message").alias("leaf"), "depth", "message")
    for k in reversed(range(len(jumps))):
        own, above = F.struct("depth", "message"), F.struct((F.col("depth") - 2**k).alias("depth"), F.col("up").alias("message"))
        both = F.explode(F.when(F.col("up").isNull(), F.array(own)).otherwise(F.array(own, above)))
        paths = paths.join(jumps[k], ["tree", "message"], "left").select("tree", "leaf", both.alias("at")).select("tree", "leaf", "at.*")
    return paths


def format_chats(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: ``tree``, ``leaf``, ``formatted`` and ``loss`` (spans of code points, end excluded).

    ``messages`` also needs ``role`` and ``text``; null counts as empty. The loss
    mask covers exactly the texts of the role ``assistant``.
    """
    clean = lambda column: F.regexp_replace(F.coalesce(column, F.lit("")), _PLAIN, r"$1\\$2")
    texts = messages.select("tree", "message", F.replace(clean("role"), F.lit("\n"), F.lit(BREAK)).alias("role"), clean("text").alias("text"))
    rows = chosen_paths(messages, branches).join(texts, ["tree", "message"])
    head = F.concat(F.lit(BEGIN), "role", F.lit("\n"))
    rows = rows.withColumns({"turn": F.concat(head, "text", F.lit(END)), "head": F.length(head).cast("long")})
    before = Window.partitionBy("tree", "leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.col("head")
    rows = rows.withColumn("begin", begin)
    span = F.when(F.col("role") == "assistant", F.struct("begin", (F.col("begin") + F.length("text")).alias("end")))
    grouped = rows.groupBy("tree", "leaf").agg(
        F.sort_array(F.collect_list(F.struct("depth", "turn"))).alias("turns"), F.sort_array(F.collect_list(span)).alias("loss")
    )
    return grouped.select("tree", "leaf", F.array_join("turns.turn", "").alias("formatted"), "loss")


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    restore = lambda text: _UNESCAPE.sub(r"\1\2", text)
    turns = (turn.removeprefix(BEGIN).split("\n", 1) for turn in formatted.split(END)[:-1])
    return [(restore(role.replace(BREAK, "\n")), restore(text)) for role, text in turns]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch in batches:
        out = []
        for row in range(len(batch)):
            tree, formatted, loss = (batch[x][row].as_py() for x in ("tree", "formatted", "loss"))
            turns = read_chat(formatted)
            learned = "".join(_UNESCAPE.sub(r"\1\2", formatted[x["begin"] : x["end"]]) for x in loss)
            told = "".join(f"{role}\n{text}\n" for role, text in turns)
            out.append((tree, len(turns), sha(told), len(learned), sha(learned), len(formatted)))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)], names=DIGESTS) if out else pa.record_batch(
            [pa.array([], kind) for kind in kinds], names=DIGESTS
        )


DIGESTS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations (``conv_id``, ``turn``, ``role``, ``text``) and digest what can be read back from the result.

    Every row answers the one before it by ``turn``; rows that repeat a turn
    follow each other by role and text, and rows without a turn come last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("message", F.row_number().over(order).cast("long"))
    parent = F.when(F.col("message") > 1, F.col("message") - 1)
    messages = checkpointed(rows.select(F.col("conv_id").alias("tree"), "message", parent.alias("parent"), "role", "text", F.lit(None).cast("double").alias("score")))
    chats = format_chats(messages).select("tree", "formatted", "loss")
    return chats.mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
