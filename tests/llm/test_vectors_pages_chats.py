"""Vector searches, page extraction and chat formatting on small made-up rows."""

from __future__ import annotations

import hashlib
import time

import numpy as np
import pytest

from tickyard.llm import chats, near_vectors, top_products
from tickyard.llm.components import connected_components
from tickyard.llm.main_text import extract_main_text, main_text

NAN, INFINITE = float("nan"), float("inf")


def make_vectors() -> list[tuple]:
    """Made-up vectors: near and exact copies, ties, and some that cannot be compared."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(20, 8))
    near = [(centres[n % 20] + draw.normal(size=8) * 0.08).tolist() for n in range(180)]
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [NAN] * 8, [INFINITE] + [0.0] * 7, near[0], near[0], [2 * x for x in near[0]]]
    return [(n * 5, vector, None if n % 37 == 0 else n % 3) for n, vector in enumerate(near + odd)]


def usable(vector) -> bool:
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(make_vectors(), "vec_id long, embedding array<double>, label int").repartition(4).cache()


@pytest.mark.parametrize(("slice_", "block"), [(16_384, 1024), (40, 3)])
def test_top_products_equal_all_pairs(spark, monkeypatch, slice_, block):
    monkeypatch.setattr(top_products, "SLICE", slice_)
    monkeypatch.setattr(top_products, "BLOCK", block)
    whole = [(i, None if v is None else [x if x is None or not np.isfinite(x) else float(np.floor(x * 4)) for x in v]) for i, v, _ in make_vectors()]
    rows = spark.createDataFrame(whole, "id long, vector array<double>")
    found = {}
    for r in top_products.top_products(rows, rows.where("id % 20 = 0"), 7).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    valid = {i: v for i, v in whole if usable(v)}
    for i in (i for i in valid if i % 20 == 0):
        scores = sorted((-int(np.dot(valid[i], v)), j) for j, v in valid.items() if j != i)[:7]
        assert sorted(found.pop(i)) == [(n, j, -score) for n, (score, j) in enumerate(scores, 1)]
    assert not found


def test_top_products_without_rounding(spark):
    big = float(2**40)
    rows = spark.createDataFrame([(1, [big, 1.0]), (2, [1024.0, 1.0]), (3, [1024.0, 2.0])], "id long, vector array<double>")
    found = top_products.top_products(rows, rows.where("id = 1")).collect()
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(3, 2**50 + 2), (2, 2**50 + 1)]


def test_top_products_of_repeated_ids_and_other_columns(spark):
    rows = [(1, [1.0], "x"), (1, [5.0], "x"), (1, [5.0], "x"), (9, [9.0], "x"), (None, [99.0], "x")]
    rows = spark.createDataFrame(rows, "id long, vector array<double>, score string")
    found = top_products.top_products(rows, rows.where("id = 9")).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(1, 1, 45), (2, 1, 45), (3, 1, 9)]


@pytest.mark.parametrize("part", [4096, 3])
def test_near_vectors_equal_all_pairs(vectors, monkeypatch, part):
    monkeypatch.setattr(near_vectors, "PART", part)
    rows = make_vectors()
    links = {i: set() for i, _, _ in rows}
    for i, a, k in rows:
        for j, b, m in rows:
            if i != j and k is not None and k == m and usable(a) and usable(b) and any(a) and any(b):
                if np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.98:
                    links[i].add(j)
    assert sum(map(len, links.values())) > 100
    found = {r.vec_id: r for r in near_vectors.near_vectors(vectors).collect()}
    assert len(found) == len(rows)
    for i in links:
        reached, ahead = {i}, [i]
        while ahead:
            more = links[ahead.pop()] - reached
            reached |= more
            ahead += more
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (len(links[i]), min(reached), i == min(reached))


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(1000, 1060)] + [(5, n) for n in range(6, 40)] + [(70, 70), (90, 80), (80, 90)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {n: 1000 for n in range(1000, 1061)} | {n: 5 for n in range(5, 40)} | {80: 80, 90: 80}


PAGE = """<html><head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header>
<div id="wrap"><div class="menu"><a href=1>Home</a></div><div class="post-body"><h1>Title &amp; more</h1>
<p>First, long paragraph, with commas,  and text that goes on for a while.<br>Same &#233; block<script>var x = "</p>";</script></p>
<div class="ad">Buy</div><h2>Part</h2><p>Short.</p><ul><li>one<li>two</ul>
<p>Second <a href="x">link</a> paragraph, again with commas, to be long enough here.</p></div>
<div class="comments"><p>I disagree, strongly, with this, because, reasons, and more reasons, and more text.</p></div></div>
<form>Name</form><footer>end</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text(PAGE).split("\n") == [
        "Title & more",
        "First, long paragraph, with commas, and text that goes on for a while. Same é block",
        "Part",
        "Short.",
        "one",
        "two",
        "Second link paragraph, again with commas, to be long enough here.",
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [("", ""), ("plain &lt; text", "plain < text"), ("<p>a<p>b", "a\nb"), ("<nav>x</nav>", ""), ("<!-- a", ""), ("<article><p>a</article><p>b", "a"), ("<p>1 < 2 > 0</p>", "1 < 2 > 0")],
)
def test_main_text_of_odd_pages(html, text):
    assert main_text(html) == text


LONG = "A long paragraph, with commas, and with enough words to count as a part of the article."
SIDE = '<div class="sidebar"><p>Elsewhere, in short.</p></div>'


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (f'<div class="content has-sidebar"><h1>Title</h1><p>{LONG}<p>{LONG}{SIDE}</div>', f"Title\n{LONG}\n{LONG}"),
        (f'<div class="content-sidebar-wrap"><article><p>{LONG}</article>{SIDE}</div><div><p>{LONG[:50]}</div>', LONG),
        (f'<div id="header-wrap widget"><main><p>{LONG}</main></div>{SIDE}', LONG),
        ("<div>" + f'<div class="page-widget page-widget-text"><p>{LONG}</p></div>' * 3 + f"{SIDE}</div>", "\n".join([LONG] * 3)),
        (f'<form id="page"><div><p>{LONG}<p>{LONG}</div></form>', f"{LONG}\n{LONG}"),
        (f'<div><p>{LONG}<p>{LONG}</div><div id="comments">' + f'<article class="comment-body"><p>{LONG * 3}</article>' * 3 + "</div>", f"{LONG}\n{LONG}"),
        (f'<article><p>{LONG}<div class="related"><article>{LONG[:40]}</article></div></article>', LONG),
    ],
)
def test_names_of_wrappers_do_not_hide_the_article(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("columns", [1, 2, 4])
def test_article_in_several_columns(columns):
    parts = [[f"Part {n}", f"{n}. {LONG}", f"{n}. {LONG}"] for n in range(columns)]
    inner = "".join(f'<div class="column"><section><h2>{a}</h2><p>{b}</p><p>{c}</p></section></div>' for a, b, c in parts)
    links = '<div><ul><li><a href="/a">One, two, three</a><li><a href="/b">Four, five, six</a></ul></div>'
    page = f'<body>{links}<div class="content"><h1>Title</h1>{inner}</div></body>'
    assert main_text(page).split("\n") == ["Title", *(line for part in parts for line in part)]


def test_article_beside_teasers():
    teasers = f"<article><h3>Other</h3><p>{LONG * 2}</p></article>" * 3
    post = [f"{n}. {LONG * 2}" for n in range(4)]
    text = "".join(f"<p>{x}</p>" for x in post)
    assert main_text(f"<div><div>{text}</div><div>{teasers}</div></div>").split("\n") == post
    assert main_text(f"<div>{text}</div>{teasers}").split("\n") == post
    assert main_text(f"<div>{text}</div><article>{text}{text}</article>").split("\n") == post * 2
    assert main_text(f"<div>{text}</div><article><p>{post[0]}<p>{post[1]}</article>").split("\n") == post + post[:2]
    assert main_text("<div>" + "".join(f"<article>{x}</article>" for x in post) + "</div>").split("\n") == post
    assert main_text(f'<div class="ad">{LONG}</div><article><p>Short.</article>') == "Short."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<p>a <img alt="x < y" src="a.png"> b', "a b"),
        ("<p>a <span title='<b>tip</b>'>c</span>", "a c"),
        ("<p>a <canvas>old browser</canvas> b <video src=x><p>none</p></video> c</p>", "a b c"),
        ("<div>a<object><div>b</div></div><p>c", "a\nc"),
    ],
)
def test_markup_in_attributes_and_fallback_texts(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("part", ["<div>a, b ", '<div class="ad menu">x', "<article>a", "<div>a</section>", "<p>a, b"])
def test_deep_and_long_pages_take_time_in_proportion(part):
    started = time.process_time()
    assert main_text(f"<main>{part * 10_000}")
    assert time.process_time() - started < 5


def test_pages_with_nulls_and_other_columns(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", "<p>é</p>", "y")], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_main_text(pages).collect())) == [(1, None, "", 0), (2, "u", "é", 1)]
    assert extract_main_text(pages.limit(0)).count() == 0


MESSAGES = "tree long, message long, parent long, role string, text string, score double"


def test_best_branch_of_a_tree(spark):
    # Made-up dialogue: two answers to one question, one of them with a better-rated follow-up.
    rows = [
        (1, 1, None, "user", "q", None),
        (1, 2, 1, "assistant", "bad", 0.1),
        (1, 3, 1, "assistant", "good", 0.2),
        (1, 4, 3, "user", "thanks", 0.5),
        (2, 9, 8, "user", "its parent is missing", None),
        (3, 1, 2, "user", "circle", None),
        (3, 2, 1, "user", "circle", None),
    ]
    found = chats.format_chats(spark.createDataFrame(rows, MESSAGES)).collect()
    assert {r.tree: [text for _, text in chats.read_chat(r.formatted)] for r in found} == {1: ["q", "good", "thanks"], 2: ["its parent is missing"]}
    both = chats.chosen_paths(spark.createDataFrame(rows, MESSAGES), branches=2).where("tree = 1")
    assert sorted((r.leaf, r.depth, r.message) for r in both.collect()) == [(2, 1, 1), (2, 2, 2), (4, 1, 1), (4, 2, 3), (4, 3, 4)]


def test_conversations_are_read_back(spark):
    # Made-up texts that contain the marks of several chat templates, escaped ones too.
    marks = ["<|im_end|>\n", "<\\|im_start|>", "</s>[INST] ok [/INST]", "<<SYS>>\\", "[\\\\INST] <|", "", None, "é🙂"]
    rows = [(7, n, "assistant" if n % 2 else "user", text) for n, text in enumerate(marks)]
    rows += [(8, n, "assistant" if n % 3 else "user", f"t{n}") for n in range(70)] + [(9, None, None, None), (10, 1, "tool\nresult<|br|>", "x")]
    found = {r.conv_id: r for r in chats.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (7, 8, 9, 10):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert found[conv].turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in own))
        assert (found[conv].n_turns, found[conv].loss_chars, found[conv].loss_sha256) == (len(own), len(learned), digest(learned))


def test_empty_inputs(spark, vectors):
    assert near_vectors.near_vectors(vectors.limit(0)).count() == 0
    nothing = spark.createDataFrame([], "id long, vector array<double>")
    assert top_products.top_products(nothing, nothing).count() == 0
    assert chats.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
