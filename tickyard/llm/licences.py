"""Find licence notices in texts and judge how freely the texts may be used.

One Aho-Corasick automaton finds all notice phrases in a single pass over a
text's words. Where it meets an identifier tag, the rest of that line is a
licence expression such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``,
which a shunting-yard parser evaluates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Phrases that always count, and their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further notices, whose labels are added.
NOTICES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "licensed under apache": "apache",
    "artistic license": "artistic",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons": "cc",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "no rights reserved": "cc0",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "free documentation license": "gfdl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "open data commons": "odc",
    "open government licence": "ogl",
    "public domain": "public-domain",
    "server side public license": "sspl",
    "free and unencumbered software": "unlicense",
    "may not be reproduced": "reserved",
    "proprietary and confidential": "reserved",
    "without permission": "reserved",
    "zlib license": "zlib",
}
RESERVED = "reserved"
TAG = "spdx license identifier"
#: How freely a text under a licence may be used, by the first part of its name; other names count as UNKNOWN.
FREEDOM = {
    "public": 1.0, "cc0": 1.0, "unlicense": 1.0, "mit": 0.9, "bsd": 0.9, "isc": 0.9, "apache": 0.9, "bsl": 0.9, "zlib": 0.9,
    "artistic": 0.8, "odc": 0.8, "ogl": 0.8, "cc": 0.7, "mpl": 0.6, "lgpl": 0.5, "epl": 0.5, "eupl": 0.5,
    "gpl": 0.4, "gfdl": 0.4, "agpl": 0.3, "sspl": 0.2, "reserved": 0.0,
}
UNKNOWN = 0.5

_TABLE = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
_WORD = re.compile(rb"[^ ]+")
_REST = re.compile(rb":([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9](?:[\w.+:-]*[\w+])?")
_BINDS = {"or": 1, "and": 2, "with": 3}


def freedom(name: str) -> float:
    return FREEDOM.get(re.split(r"[-.\d]", name.lower(), maxsplit=1)[0] or name.lower(), FREEDOM.get(name.lower(), UNKNOWN))


def evaluate(expression: str) -> tuple[float | None, list[str]]:
    """The freedom that a licence expression gives, and the licences it names.

    A choice (or) gives the freer side, a sum of duties (and) the stricter one,
    and an exception (with) lifts a licence half-way to full freedom. What follows
    a complete expression is ignored; malformed ones give None.
    """
    values: list[float] = []
    waiting: list[str] = []
    names: list[str] = []

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        values.append({"or": max(left, right), "and": min(left, right), "with": (1 + left) / 2}[operator])

    before = ""
    try:
        for token in _TOKEN.findall(expression):
            word = token.lower()
            if before not in ("", "(", *_BINDS) and word not in (")", *_BINDS):
                break  # two names in a row: the expression has ended, and other text follows
            before = word
            if word == "(":
                waiting.append(word)
            elif word == ")":
                while waiting[-1] != "(":
                    apply(waiting.pop())
                waiting.pop()
            elif word in _BINDS:
                while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                    apply(waiting.pop())
                waiting.append(word)
            else:
                if not (waiting and waiting[-1] == "with"):
                    names.append(word)
                values.append(freedom(word))
        while waiting:
            apply(waiting.pop())
    except (IndexError, KeyError):
        return None, names
    return (values[0] if len(values) == 1 else None), names


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **BASE, TAG: ""}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan(text: bytes, automaton: ahocorasick.Automaton) -> dict:
    """Notices of one UTF-8 text; words count from 0."""
    plain = text.translate(_TABLE)
    words = plain.split()
    line = " " + b" ".join(words).decode("latin-1") + " "
    places, base, labels, scores, counted, at = [], set(), set(), [], 0, 0
    ends: list[int] = []
    for end, (phrase, label) in automaton.iter(line):
        start = end - len(phrase) - 1
        if start >= at:
            counted, at = counted + line.count(" ", at, start), start
            place = counted
        else:
            place = counted - line.count(" ", start, at)
        if phrase in BASE:
            places.append(place)
            base.add(label)
        if phrase == TAG:
            ends = ends or [word.end() for word in _WORD.finditer(plain)]
            rest = _REST.match(text, ends[place + TAG.count(" ")])  # the expression stands between the tag and the end of its line
            value, names = evaluate(rest[1].decode("utf-8", "replace")) if rest else (None, [])
            if value is not None:
                labels.update(names)
                scores.append(value)
        else:
            labels.add(label)
            scores += [freedom(label)] if label != RESERVED else []
    if not scores and RESERVED in labels:
        scores = [FREEDOM[RESERVED]]
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(labels | base)),
        "score": min(scores, default=UNKNOWN),
    }


FOUND = pa.schema(
    [(x, pa.int64()) for x in ("n_words", "n_base", "first_word", "last_word")]
    + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Scan the whole ``text`` of each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of ``BASE`` phrases),
    ``first_word`` and ``last_word`` (the smallest and largest start of such a
    place, else null), ``base_labels`` and ``labels`` (sorted, comma-joined) and
    ``score`` (0: all rights reserved, 1: free for any use, 0.5: nothing said;
    with several licences the strictest counts, and reserved rights only where
    there is none). Null counts as empty; repeated rows are returned as often.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            found = pa.RecordBatch.from_pylist([scan(x.as_py() or b"", automaton) for x in texts], schema=FOUND)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found.columns], names=["doc_id", *found.schema.names])

    kinds = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {kinds}")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document of ``folder``."""
    return scan_licences(spark.read.parquet(f"{folder}/documents.parquet"))
