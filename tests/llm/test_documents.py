"""Jobs over documents, against plain versions of the same rules on small made-up texts."""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tickyard.llm import bpe, licences, mixing, near_duplicates, quality, shingles as shingling, token_files
from tickyard.session import run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in lowered.translate(dict.fromkeys([*range(9, 14)], " ")).split(" ") if w]


def shingles(text: str | None, width: int) -> set:
    found = words(text)
    if len(found) < width:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + width]) for i in range(len(found) - width + 1)}


def make_documents() -> list[tuple]:
    """Made-up texts: exact and near copies, short, blank and null ones, a very long one, and a repeated row."""
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = []
    for _ in range(25):
        base = draw.choices(vocabulary, k=draw.randint(4, 120))
        texts.append(" ".join(base))
        for _ in range(draw.randint(0, 6)):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append("\n".join(copy).upper() if draw.random() < 0.3 else "  ".join(copy))
    texts += ["", None, " \t\n", "one", "ONE", "one two", "one\x0btwo", "é è\x00", "x" * 9000, " ".join(draw.choices(vocabulary, k=40_000))]
    rows = [(n * 3 + 1, text, "en", draw.choice(["a", "b", None, "ü"]), len(text or "")) for n, text in enumerate(texts)]
    return [*rows, rows[0]]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return make_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def expected_groups(rows: list[tuple], width: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {row[0]: shingles(row[1], width) for row in rows}
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if low[a] < low[b] and shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    low[b], changed = low[a], True
    return {i: (len(sets[i]), low[i]) for i in sets}


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, rows, width, percent):
    found = near_duplicates.near_duplicates(docs, width, percent).collect()
    expected = expected_groups(rows, width, percent)
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


@pytest.mark.parametrize("size", [1, 7, 16])
def test_words_longer_than_a_piece_count_once(monkeypatch, size):
    texts = pa.array(["a " + "xY" * 40 + " b  c", "z" * 64, " " * 40 + "é" * 30, "one two", "", "w" * 16 + " " + "v" * 15 + " u"])

    def found() -> list[list[int]]:
        rows = []
        for _, _, hashes, counts in shingling.hashed_words(texts):
            rows += [part.tolist() for part in np.split(hashes, np.cumsum(counts)[:-1])]
        return rows

    whole = found()
    assert [len(row) for row in whole] == [4, 1, 1, 2, 0, 3]
    monkeypatch.setattr(shingling, "CHUNK_BYTES", size)
    assert found() == whole


def test_near_duplicates_in_divided_groups(docs, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LIST_PART", 2)
    monkeypatch.setattr(near_duplicates, "GROUP_PART", 2)
    found = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(rows, 3, 85)


def test_distinct_documents_keep_one_row_of_each_group(docs, rows):
    kept = near_duplicates.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({low for _, low in expected_groups(rows, 5, 80).values()})


def test_mix_meets_targets(docs, rows):
    found = mixing.mix(docs).collect()
    sizes = {row[0]: len(words(row[1])) for row in rows}
    assert {r.doc_id: r.size for r in found} == sizes
    assert sum(r.repeats for r in found) == len(rows)
    totals, targets, taken = {}, {}, {}
    for r in found:
        totals[r.source] = totals.get(r.source, 0) + r.size * r.repeats
        taken[r.source] = taken.get(r.source, 0) + r.size * r.repeats * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert all(r.source_size == totals[r.source] for r in found)
    left, weight, target = float(sum(totals.values())), {"a": 1, "b": 2, "ü": 3, None: 1}, {}
    while True:
        share = left / sum(w for s, w in weight.items() if s not in target)
        over = [s for s, w in weight.items() if s not in target and share * w > 3 * totals[s]]
        if not over:
            break
        for source in over:
            target[source] = 3.0 * totals[source]
            left -= target[source]
    target |= {s: share * w for s, w in weight.items() if s not in target}
    assert targets == pytest.approx(target)
    largest = {r.source: max(x.size * x.repeats for x in found if x.source == r.source) for r in found}
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1 for s in totals)


def test_mix_is_repeatable_over_levels(docs, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 5)
    monkeypatch.setattr(mixing, "FAN", 2)
    first, again = (sorted(mixing.mix(x).collect(), key=str) for x in (docs, docs.repartition(3)))
    assert first == again
    for source in {r.source for r in first}:
        own = [r for r in first if r.source == source]
        assert abs(sum(r.size * r.repeats * r.copies for r in own) - own[0].target) <= max(r.size * r.repeats for r in own) / 2 + 1


def test_mixed_documents_repeat_rows(docs):
    copies = {(r.doc_id, r.source): r.copies * r.repeats for r in mixing.mix(docs).collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = {(r.doc_id, r.source): r["count"] for r in mixed.groupBy("doc_id", "source").count().collect()}
    assert counts == {key: n for key, n in copies.items() if n}


def test_encoding_equals_the_library(docs, spark):
    from tokenizers import Tokenizer

    path = bpe.word_vocabulary()
    library = Tokenizer.from_file(path)
    odd = ["it's <|endoftext|>fine<|startoftext|>", "ΑΣ Σ İ ﬁ Å é", "a b\u0085c\x1cd", "don't'll '", "漢字かな 123 ½", "🙂🙃 ab" * 50]
    more = spark.createDataFrame([(-n, text, None, None, None) for n, text in enumerate(odd, 1)], DOCS)
    apart = bpe.decode_ids(bpe.encode_texts(docs.union(more), path), path)
    assert bpe.encode_texts(docs.union(more), path, decode=True).exceptAll(apart).count() == 0
    for r in apart.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_pieces_have_the_ids_of_the_whole_text(monkeypatch):
    from tokenizers import Tokenizer

    path, draw = bpe.word_vocabulary(), random.Random(5)
    library, encoder = Tokenizer.from_file(path), bpe.Encoder(bpe.vocabulary(path))
    letters = [*"aBJst''12=<,.|\n \tİΣσß½漢é\x1c\x00\x85IHK", "ll", "\u030c", "\u0338", "\u0307", "\u0331"]
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 14))) for _ in range(5000)]  # made up
    controls = ["x<|endoftext|>Y's", "<|ENDOFTEXT|>", "A<|b", ""]
    for part in ([x for x in texts if "<|" not in x], [*texts[:200], *controls]):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([x.encode() for x in part])]
        assert found == [library.encode(x, add_special_tokens=False).ids for x in part]
    monkeypatch.setattr(bpe, "PORTION", 10)
    rows = pa.record_batch({"text": pa.array(["a" * 4, None, "b" * 25, "", "c" * 3, "d" * 9])})
    assert pa.Table.from_batches(bpe.portions(rows, 0)).to_pylist() == rows.to_pylist()
    assert [len(x) for x in bpe.portions(rows, 0)] == [2, 2, 1, 1]
    assert not list(bpe.portions(rows.slice(0, 0), 0))


def test_a_word_is_kept_once_whatever_stands_beside_it():
    vocabulary = bpe.vocabulary(bpe.word_vocabulary())
    encoder = bpe.Encoder(vocabulary)
    encoder.encode([f"{word}{mark} {mark}{word}".encode() for word in ("tree", "Tree", "TREE") for mark in ",.;!"])
    assert set(encoder.table) == {b"tree", b",", b".", b";", b"!", *(name.encode() for name in vocabulary.special)}


def test_token_files_give_documents_back(docs, rows, spark, monkeypatch):
    from tokenizers import Tokenizer

    path, folder = bpe.word_vocabulary(), run_dir(spark, "token-file-test")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, folder, path)
    expected, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0], row[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.stored_documents(spark, folder).collect()), key=lambda x: x[1]) == expected
    some = {r.doc_id: r.ids for r in token_files.read_documents(spark, folder, [4, 7, 8, 10**12]).collect()}
    texts = {row[0]: row[1] for row in rows}
    assert some == {i: [*library.encode(texts[i], add_special_tokens=False).ids, 1] for i in (4, 7)}


@pytest.mark.parametrize("count", [0, 1, 2, 7, 1000])
def test_index_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(-(2**62), 2**62, count)
    index = token_files.build_index(keys)
    assert len(index[1]) == count
    assert token_files.find(keys, *index).tolist() == list(range(count))
    assert (token_files.find(np.arange(1000), *index) < 0).all()


def test_licence_places_and_expressions(spark):
    texts = [
        "CC-BY cc by, BY: all rights\nreserved. All rights reserved",
        "GNU General Public License",
        "SPDX-License-Identifier: MIT OR (GPL-2.0 WITH Classpath-exception-2.0)\nmore text",
        "SPDX-License-Identifier: (MIT AND",
        "call rights reserved accby",
        "",
        None,
    ]
    found = licences.scan_licences(spark.createDataFrame([(n, t, None, None, None) for n, t in enumerate(texts)], DOCS))
    found = {r.doc_id: r for r in found.collect()}
    assert [found[0][x] for x in ("n_words", "n_base", "first_word", "last_word", "base_labels")] == [11, 4, 0, 8, "cc-by,reserved"]
    assert (found[1].base_labels, found[1].n_base, found[1].first_word) == ("gpl", 1, 1)
    assert (found[2].labels, found[2].score, found[2].n_base) == ("gpl-2.0,mit", 0.9, 0)
    assert found[3].labels == ""  # the expression is malformed
    assert [found[n].n_words for n in (4, 5, 6)] == [4, 0, 0]
    assert all(found[n].n_base == 0 and found[n].first_word is None and found[n].labels == "" for n in (4, 5, 6))


@pytest.mark.parametrize(
    ("expression", "value"),
    [("MIT", 0.9), ("MIT AND GPL-3.0", 0.4), ("MIT OR GPL-3.0 AND reserved", 0.9), ("(MIT OR GPL) AND GPL", 0.4), ("GPL WITH x", 0.7), ("MIT OR", None), (")(", None), ("", None)],
)
def test_licence_expressions(expression, value):
    assert licences.evaluate(expression)[0] == (pytest.approx(value) if value is not None else None)


@pytest.mark.parametrize(
    ("text", "labels", "score"),
    [
        ("SPDX-License-Identifier: MIT Copyright 2020 Foo Bar", "mit", 0.9),
        ("/* SPDX-License-Identifier: GPL-2.0-only */ SPDX-License-Identifier: ISC", "gpl-2.0-only,isc", 0.4),
        ("x\r\nspdx-license-identifier:MIT.\nAND GPL", "mit", 0.9),
        ("Copyright Foo. All rights reserved.\nRedistribution and use in source and binary forms is permitted", "bsd,reserved", 0.9),
        ("SPDX License Identifier MIT", "", 0.5),
    ],
)
def test_licence_labels(text, labels, score):
    found = licences.scan(text.encode(), licences._automaton())
    assert (found["labels"], found["score"]) == (labels, score)


def test_licence_places_equal_a_plain_search():
    draw = random.Random(8)
    few = ["all", "rights", "reserved", "cc", "by", "general", "public", "license", "é", "x1", "spdx-license-identifier: mit\n"]
    for _ in range(300):
        text = "".join(draw.choice(few) + draw.choice([" ", "-", "\n", ", "]) for _ in range(draw.randint(0, 40))).upper()
        plain = [w for w in "".join(c.lower() if c.isascii() and c.isalnum() else " " if c.isascii() else c for c in text).split(" ") if w]
        places = [i for phrase in licences.BASE for i in range(len(plain)) if plain[i : i + len(phrase.split())] == phrase.split()]
        found = licences.scan(text.encode(), licences._automaton())
        assert (found["n_words"], found["n_base"]) == (len(plain), len(places))
        assert (found["first_word"], found["last_word"]) == (min(places, default=None), max(places, default=None))


def test_many_licence_tags_take_time_in_proportion():
    started = time.process_time()
    found = licences.scan(b"SPDX-License-Identifier: MIT OR GPL-2.0\n" * 10_000, licences._automaton())
    assert (found["labels"], found["score"]) == ("gpl-2.0,mit", 0.9)
    assert time.process_time() - started < 5


def test_quality_on_held_out_documents(spark, sf001):
    scores = quality.quality_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = scores.where("held_out").join(labels, "doc_id").collect()
    assert {r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scores.collect()} == {True}
    good, bad = ([r.score for r in found if r.quality == x] for x in (1, 0))
    above = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert above > 0.95
    assert sum(r.predicted == r.quality for r in found) > 0.93 * len(found)


def test_quality_of_odd_rows(docs, spark):
    labels = spark.createDataFrame([(1, 1), (4, 0), (7, None)], "doc_id long, quality int")
    assert quality.good_documents(docs, labels).columns == docs.columns
    unknown = quality.fit_quality(quality.with_statistics(docs), labels.limit(0))
    assert {r.score for r in quality.with_scores(quality.with_statistics(docs), unknown).collect()} == {0.5}


def test_empty_tables(nothing, spark):
    path, folder = bpe.word_vocabulary(), run_dir(spark, "empty-token-files")
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert mixing.mixed_documents(nothing).count() == 0
    assert bpe.decode_ids(bpe.encode_texts(nothing, path), path).count() == 0
    assert licences.scan_licences(nothing).count() == 0
    assert quality.good_documents(nothing, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
    token_files.write_token_files(nothing, folder, path)
    assert token_files.stored_documents(spark, folder).count() == 0


def test_columns_with_clashing_names(docs, spark):
    from pyspark.sql import functions as F

    extra = ["ids", "decoded", "score", "statistics", "row", "size", "copies", "class", "key", "part", "count", "unit", "kept", "set"]
    wide = docs.limit(20).withColumns({name: F.lit("x") for name in extra})
    labels = spark.createDataFrame([(1, 1), (4, 0)], "doc_id long, quality int")
    assert near_duplicates.distinct_documents(wide).columns == wide.columns
    assert mixing.mixed_documents(wide).columns == wide.columns
    assert quality.good_documents(wide, labels).columns == wide.columns
    assert set(bpe.encode_texts(wide, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).columns) == set(wide.columns)
