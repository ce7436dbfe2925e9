"""Centroid clusters, infilling texts and quality rules, against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickyard.llm import centroids, infilling, rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_clusters(vectors: np.ndarray, start: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroids by all distances, after moving the centroids; ties go to the first."""
    middle = start.copy()
    for left in range(rounds, -1, -1):
        away = np.square(vectors[:, None] - middle[None]).sum(axis=-1)
        own = away.argmin(axis=1)
        for k in range(len(middle) if left else 0):
            if (own == k).any():
                middle[k] = vectors[own == k].sum(axis=0) // np.count_nonzero(own == k)
    return own, away[np.arange(len(own)), own], middle


def test_transform_keeps_distances():
    draw = np.random.default_rng(2)
    a, b = draw.integers(-900, 900, (2, 50, 16))
    assert (np.square(centroids.walsh(a) - centroids.walsh(b)).sum(axis=1) == 16 * np.square(a - b).sum(axis=1)).all()
    assert centroids.walsh(np.ones((1, 8), np.int64)).tolist() == [[8, 0, 0, 0, 0, 0, 0, 0]]  # the coarsest comes first


@pytest.mark.parametrize("width", [2, 8, 64])
def test_clusters_equal_all_distances(spark, width):
    draw = np.random.default_rng(width)
    vectors = np.concatenate([draw.integers(-40, 40, (300, width)), np.zeros((5, width), int), draw.integers(-3, 3, (40, width))])
    start = np.concatenate([vectors[:9], vectors[:2], np.full((1, width), 9000)])  # ties between equal centroids, and one that stays empty
    own, away, middle = plain_clusters(vectors, start, 4)
    rows = [(i, "x", [float(x) for x in v]) for i, v in enumerate(vectors)]
    found, final = centroids.cluster(spark.createDataFrame(rows, "vec_id long, cluster string, vector array<double>").repartition(5), start, 4)
    assert (final == middle).all()
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == {i: (int(k), int(d)) for i, (k, d) in enumerate(zip(own, away))}


def test_clusters_of_very_large_components_and_of_nothing(spark):
    rows = spark.createDataFrame([(1, [1e30] * 64), (2, [-1e30] * 64)], "vec_id long, vector array<double>")
    start = np.full((1, 64), -centroids.LARGEST)
    found, _ = centroids.cluster(rows, start, 0)
    assert {r.vec_id: r.distance for r in found.collect()} == {1: 64 * (2 * centroids.LARGEST) ** 2, 2: 0}
    found, final = centroids.cluster(rows.limit(0), start, 3)
    assert found.collect() == [] and (final == start).all()
    assert centroids.cluster(rows, start[:0], 3)[0].collect() == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_embedding_clusters(spark, name):
    folder = f"{os.environ['TEST_DATA_DIR']}/{name}"
    whole = {}
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if r.embedding is not None and len(r.embedding) == 64 and all(x is not None and np.isfinite(x) for x in r.embedding):
            whole.setdefault(r.vec_id, []).append([int(np.floor(x * 256)) for x in r.embedding])
    drawn = sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    ids = [i for i in whole for _ in whole[i]]
    vectors = np.array([v for i in whole for v in whole[i]])
    own, away, middle = plain_clusters(vectors, np.array([v for i in drawn for v in sorted(whole[i])][:40]), 5)
    digest = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in middle.tolist()]
    want = Counter((i, int(k), int(d), int(away[own == k].sum()), int(away.sum()), digest[k]) for i, k, d in zip(ids, own, away))
    assert Counter(map(tuple, centroids.embedding_clusters(spark, folder).collect())) == want


TEXTS = [None, "", "one line", "a\n", "\n\n\n", "a\nb\nc", "é\r\nü x\n\n end ", "holds <S> itself\nb", "<\nP>\nS>", "x" * 500_000 + "\n", "line\n" * 200_000]


def test_texts_with_their_middle_last(spark):
    rows = [(i, text, "mine") for i, text in enumerate(TEXTS * 4)] + [(None, "a\nb", "mine"), (5, "a\nb\nc", "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    found = infilling.with_middles_last(docs).withColumn("restored", infilling.original()).collect()
    assert len(found) == len(rows)
    for r in found:
        text = r.text or ""
        parts = re.findall(r"[^\n]*\n|[^\n]+", text)
        draws = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        one, two, _, order = (int(draws[k : k + 8], 16) for k in range(0, 32, 8))
        first, last = sorted((one % (len(parts) + 1), two % (len(parts) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (parts[:first], parts[first:last], parts[last:]))
        assert r.n == len(parts) and r.restored == text
        if not text or "<S>" in text:
            assert (r.form, r.prefix_chars, r.middle_chars, r.output) == ("plain", None, None, text)
        elif order % 100 < 50:
            assert (r.form, r.output) == ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            assert (r.form, r.output) == ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
        if r.form != "plain":
            assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
    assert infilling.with_middles_last(docs.limit(0)).collect() == []
    assert {r.form for r in infilling.with_middles_last(docs, rate=0).collect()} == {"plain"}


def plain_counts(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    again = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_rule_counts_equal_plain_ones(spark):
    draw = random.Random(4)
    few = ["a", "A", "bb", "é", "#x|", " ", "\x85"]
    texts = [None, "", " \n\t", "a b c d e f g h", "a b c d e f g h " * 2, "a\na \na\n\n \n\na", "x" * 3_000_000 + " y", "a b " * 1_000_000]
    texts += ["".join(draw.choice(few) + draw.choice("  \n\t\r") for _ in range(draw.randint(1, 90))) for _ in range(300)]
    docs = spark.createDataFrame([(i, text, "mine") for i, text in enumerate(texts)], "doc_id long, text string, n_words string").repartition(4)
    found = {r.doc_id: tuple(r)[2:7] for r in rules.with_counts(docs).collect()}
    assert found == {i: plain_counts(text) for i, text in enumerate(texts)}
    assert rules.with_counts(docs.limit(0)).collect() == []


def test_verdicts_on_held_out_documents(spark):
    draw = random.Random(6)
    plain = lambda: " ".join("".join(draw.choices("etaoinshr", k=draw.randint(2, 9))) for _ in range(draw.randint(30, 200)))
    noisy = [lambda t: t.replace(" ", " | "), lambda t: t.replace(" ", "$$$ "), lambda t: t.upper().replace(" ", "!! ")]
    rows = [(i, plain() if i % 5 else noisy[i % 3](plain()), int(i % 5 > 0)) for i in range(3000)]
    rows += [(5000, None, None), (5001, "too short", 1), (None, plain(), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(4)
    counted = rules.with_counts(docs)
    forest = rules.fit_forest(counted.drop("quality"), docs.select("doc_id", "quality"))
    found = rules.with_verdicts(counted, forest).withColumn("held", rules.fold() == 0).collect()
    held = [r for r in found if r.held and r.doc_id < 3000]
    assert np.mean([r.kept for r in held if r.quality]) > 0.99 and np.mean([r.kept for r in held if not r.quality]) < 0.05
    assert {r.doc_id: (r.base_failed, r.kept) for r in found if r.doc_id in (5000, 5001)} == {5000: (True, False), 5001: (True, False)}
    assert next(r.kept for r in found if r.doc_id is None)
    unlabelled = rules.fit_forest(counted.drop("quality"), docs.select("doc_id", F.lit(None).cast("int").alias("quality")))
    assert all(r.kept != r.base_failed for r in rules.with_verdicts(counted, unlabelled).collect())


def test_every_labelled_document_counts(spark):
    """A single bad document among 100,000 labelled ones shows what is unusual."""
    bad = 10
    plain = dict.fromkeys(rules.COUNTS, 0) | {"n_words": 100, "word_chars": 500, "n_lines": 10, "n_letters": 400}
    counted = spark.range(100_000).select(F.col("id").alias("doc_id"), *(F.lit(n).cast("long").alias(name) for name, n in plain.items()))
    counted = counted.withColumn("n_symbols", F.when(F.col("doc_id") == bad, 90).otherwise(0).cast("long"))
    forest = rules.fit_forest(counted, counted.select("doc_id", (F.col("doc_id") != bad).cast("int").alias("quality")))
    assert [r.doc_id for r in rules.with_verdicts(counted, forest).where("not kept").collect()] == [bad]
