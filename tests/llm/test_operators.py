"""The corpus operators on small rows made up for these tests, against plain Python."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from contactlab.llm import (
    contamination,
    fingerprints,
    languages,
    line_chunks,
    near_duplicates,
    pages,
    passage_graph,
    suffix_groups,
    toxicity,
)

DOCS = "doc_id long, text string, hash string, n_lines string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, near copies, shared passages, periodic, empty, NULL and one-word texts; columns with clashing names."""
    base, shared = words(1, 300), words(2, 70)
    near = base.split()
    near[100] = "changed"
    texts = [
        base, base, " ".join(near), f"{words(3, 40)} {shared} {words(4, 30)}", f"{shared}\n{words(5, 90)}",
        "ha " * 400, "ha " * 300, "", None, "Re.", "é" * 500, words(6, 120) + "\n" + shared, " \t\n ",
    ]
    rows = [(i * 3, t, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, base, None, None)], DOCS).cache()


def known(df) -> list[tuple[int, str]]:
    return [(r.doc_id, r.text or "") for r in df.collect() if r.doc_id is not None]


def test_repeated_passages_match_brute_force(spark, odd_docs):
    seen: set = set()
    want = {}
    for doc_id, text in sorted(known(odd_docs)):
        own = text.split()
        gone, new = [False] * len(own), set()
        for i in range(len(own) - 49):
            window = tuple(own[i : i + 50])
            if window in seen:
                gone[i : i + 50] = [True] * 50
            new.add(window)
        seen |= new
        want[doc_id] = " ".join(w for w, g in zip(own, gone, strict=True) if not g)
    got = passage_graph.drop_repeated_passages(odd_docs).collect()
    assert {r.doc_id: r.kept_text for r in got if r.doc_id is not None} == want
    assert [r.n_removed for r in got if r.doc_id is None] == [0]


def test_repeated_bytes_match_brute_force(spark, odd_docs):
    texts = [(i, t.encode()) for i, t in known(odd_docs)]
    starts = Counter(t[i : i + 400] for _, t in texts for i in range(len(t) - 399))
    want = {}
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if starts[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        want[doc_id] = bytes(np.frombuffer(text, np.uint8)[~gone])
    got = suffix_groups.drop_repeated_bytes(odd_docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in got if r.doc_id is not None} == want


def test_near_duplicates_share_the_smallest_id(spark, odd_docs):
    got = {r.doc_id: r.group_id for r in near_duplicates.duplicate_groups(odd_docs).collect()}
    assert got[0] == got[3] == got[6] == 0
    assert all(got[i] == i for i in (9, 12, 21, 24, 27, 30, 33, 36)) and got[None] is None


def test_groups_in_a_template_family_match_brute_force(spark):
    # made-up letters with one template each; the own part of a text makes pairs more or less similar than 0.8
    template = words(90, 60)
    texts = {i: f"{words(100 + i // 3, 8 + i % 11)} {template} {words(300 + i // 2, i % 7)}" for i in range(60)}
    bags = {}
    for i, text in texts.items():
        own = text.split()
        bags[i] = Counter(tuple(own[j : j + 5]) for j in range(len(own) - 4))
    group = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total() and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert 1 < len(set(group.values())) < 60
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in near_duplicates.duplicate_groups(docs).collect()} == group


def test_the_rarest_shingles_lose_no_similar_pair(spark):
    # every text is a group of its own, so all similar pairs have to come from their common rare shingles
    template = words(91, 60)
    texts = {i: f"{words(400 + i // 4, 3 + i % 9)} {template} {words(600 + i, i % 5)}" for i in range(50)}
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, group_id long")
    bag = docs.select("doc_id", "text").mapInArrow(near_duplicates._bag_column, "doc_id long, bag binary").cache()
    found = near_duplicates._sharing_rare_shingles(docs.select("doc_id", "group_id"), bag, 0.8)
    got = {(min(r), max(r)) for r in near_duplicates._alike(found, bag, 0.8).collect()}
    own = {r.doc_id: set(np.frombuffer(r.bag, np.uint32).tolist()) for r in bag.collect()}
    want = {(a, b) for b in own for a in range(b) if len(own[a] & own[b]) >= 0.8 * len(own[a] | own[b])}
    assert want and got == want


def test_texts_that_share_an_id_lose_nothing(spark):
    shared = "\n".join(words(i, 30) for i in range(80, 84))
    unique = "\n".join(words(i, 30) for i in range(84, 88))
    rows = [(1, shared), (2, shared), (2, unique), (3, unique), (3, unique), (4, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for run in (passage_graph.drop_repeated_passages, suffix_groups.drop_repeated_bytes, line_chunks.drop_repeated_chunks):
        got = {(r.doc_id, r.n_removed > 0) for r in run(docs).collect()}
        assert {(2, False), (4, True)} <= got and (2, True) not in got


def test_repeated_rows_stay_once(spark):
    one, other = words(70, 100), words(71, 100)
    rows = [(1, one), (1, one), (2, one), (3, other), (3, words(72, 100)), (3, other), (None, one), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.text) for r in near_duplicates.drop_near_duplicates(docs).collect())
    assert got == {rows[0]: 1, rows[3]: 1, rows[4]: 1, rows[6]: 2}


def test_signatures_estimate_weighted_similarity():
    one, other = b"a b c d e f g " * 40 + words(7, 200).encode(), b"a b c d e f g " * 20 + words(7, 200).encode()
    doc, hashes, counts = near_duplicates.bags([one, other])
    bag = [dict(zip(hashes[doc == i].tolist(), counts[doc == i].tolist(), strict=True)) for i in (0, 1)]
    least = sum(min(n, bag[1].get(h, 0)) for h, n in bag[0].items())
    true = least / (sum(bag[0].values()) + sum(bag[1].values()) - least)
    times = near_duplicates.signatures(doc, hashes, counts, 2, registers=4096)
    assert abs((times[0] == times[1]).mean() - true) < 0.04


def test_repeated_line_chunks_go_and_all_else_stays(spark):
    passage = "\n".join(words(i, 6) for i in range(10, 40))
    rows = [(1, f"first\n{passage}\nend", "x", "y"), (2, f"one\ntwo\n{passage}\nlast", "x", "y"), (3, None, "x", "y"), (None, passage, "x", "y")]
    got = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[1].text == rows[0][1] and got[None].text == passage and got[3].text is None and got[3].n_lines == 0
    assert got[2].n_removed > 15 and got[2].text.startswith("one\ntwo") and got[2].text.endswith("last")
    assert got[2].hash == "x" and len(got[2].text.split("\n")) == got[2].n_lines - got[2].n_removed


def test_every_run_of_repeated_lines_goes(spark):
    a, b, c, d, e = (words(i, 12) for i in range(50, 55))
    texts = [
        f"{a}\n{b}\n{c}\n{d}", f"new\n{b}\n{c}\nown", f"{a}\nother\n{d}", f"{c}\n\n{d}\nown", f"{e}\n\nx", f"y\n\n{e}\n\nz",
        "ha\nha\nha", "\n".join(["ho"] * 5), f"{a}\n{b}\n{c}\n{d}",
    ]
    want = [texts[0], "new\nown", texts[2], "own", texts[4], texts[5], texts[6], "ho\nho", ""]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(docs, min_chars=0).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_ordinary_short_line_pairs_stay(spark):
    texts = ["if a:\n  f()\n}\n}", "int main() {\n  while (x) {\n    g();\n}\n}", "\n".join(["x", words(1, 9), words(2, 9), "}"]), "\n".join([words(1, 9), words(2, 9)])]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert [got[i] for i in range(4)] == [*texts[:3], ""]


def test_leaks_with_changed_values_need_consistent_ones(spark):
    item = "A train leaves {a} at {n} pm and travels {m} km to reach Paris, how fast was the train from {b} moving on average?"
    texts = [
        (1, "so. " + item.format(a="Berlin", b="Berlin", n=5, m=300)),
        (2, item.format(a="Madrid", b="Madrid", n=7, m=450)),
        (3, item.format(a="Madrid", b="Porto", n=7, m=450)),
        (4, None),
        (5, words(8, 100)),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(9, item.format(a="Berlin", b="Berlin", n=5, m=300)), (8, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.changed) for r in contamination.find_leaks(docs, items).collect()}
    assert got == {(1, 9, False), (2, 9, True)}
    assert {r.doc_id for r in contamination.drop_leaks(docs, items).collect()} == {3, 4, 5}


def test_number_heavy_items_match_by_their_whole_template_and_short_ones_word_for_word(spark):
    items = [(1, "A car drives 60 km in 2 hours; how far in 5 hours?"), (2, "Who wrote the play Hamlet?"), (3, "?"), (4, "1 2 3 4 5 6 7 8 9 10")]
    texts = [
        "So, a test. A car drives 60 km in 2 hours; how far in 5 hours? Say it.", "A car drives 70 km in 3 hours; how far in 4 hours?",
        "They asked, Who wrote the play Hamlet? Nobody knew.", "Who wrote the play Macbeth?", "",
        "A car drives 70 km in 3 hours; how long in 4 hours?", "11 12 13 14 15 16 17 18 19 20", "A car drives 60 km in 2 hours",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(0, 1, 1.0, False), (1, 1, 1.0, True), (2, 2, 1.0, False)}


def test_names_that_begin_sentences_can_change(spark):
    item = "{0} has {1} apples. {0} buys {2} more. {0} eats {3}. How many apples does {0} have?"
    texts = [item.format("Amy", 7, 4, 1), "In The Hague: " + item.format("Tom", 5, 3, 2), item.format("Amy", 7, 4, 1).replace("does Amy", "does Bob")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contamination.find_leaks(docs, spark.createDataFrame([(1, item.format("Tom", 5, 3, 2))], "item_id long, text string"))
    assert {(r.doc_id, r.changed) for r in found.collect()} == {(0, True), (1, False)}


def test_edited_texts_take_the_next_document(spark, odd_docs):
    rows = sorted(known(odd_docs), reverse=True)
    got = {r.doc_id: r for r in fingerprints.edit_resistance(odd_docs.where("doc_id IS NOT NULL")).collect()}
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        assert got[doc_id].edited_text == text[: len(text) - len(text) // 3] + after[: len(text) // 3]
    assert got[0].fingerprint == got[3].fingerprint and got[3].near_next == 1.0 and 0 < got[0].near_edited < 1


def test_packing_places_every_token_once(spark, odd_docs):
    packing = pytest.importorskip("contactlab.llm.packing")
    rows = packing.pack(packing.token_pieces(odd_docs)).toPandas()
    assert (rows["ids"].map(len) == rows["length"] * 4).all()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own["length"].cumsum() - own["length"] == own["offset"]).all() and own["length"].sum() <= packing.CAPACITY
    for _, own in rows[rows.doc_id > 3].sort_values("start").groupby("doc_id"):
        assert (own["length"].cumsum() - own["length"] == own["start"]).all()
        assert own["length"].sum() == own["doc_tokens"].iloc[0]


def test_short_pieces_fill_sequences(spark):
    packing = pytest.importorskip("contactlab.llm.packing")
    pieces = spark.range(20_000).select("id", (F.col("id") % 32 + 1).alias("length")).union(spark.range(9_000).select("id", F.lit(1)))
    rows = packing.pack(pieces).toPandas().sort_values(["sequence_id", "offset"])
    own = rows.groupby("sequence_id")["length"]
    assert len(rows) == 29_000 and own.sum().max() <= packing.CAPACITY
    assert (own.cumsum() - rows["length"] == rows["offset"]).all()
    assert rows["length"].sum() > 0.95 * packing.CAPACITY * own.ngroups


def test_languages_are_told_apart(spark):
    texts = [("de", "der und die nicht eine schön über straße"), ("fr", "le les une être avec été leçon où"), ("en", "the and with this that have from")]
    rows = [(i, " ".join(random.Random(i).choices(t.split(), k=30)), lang) for i in range(60) for lang, t in [texts[i % 3]]]
    docs = spark.createDataFrame([*rows, (97, "½ ² ⅷ", None), (98, "12 34 !", "de"), (99, None, None)], "doc_id long, text string, lang string")
    got = languages.identify(docs, languages.fit(docs.where("doc_id < 40"))).collect()
    assert all(r.lang_pred == r.lang for r in got if r.doc_id < 90)
    assert {(r.lang_pred, r.score) for r in got if r.doc_id > 90} == {("und", 0.0)}


def test_toxicity_learns_labels_and_scores_every_text(spark):
    # "blorp" stands for an insult; texts and labels are made up
    rows = [(i, words(i, 40) + (" blorp blorp you" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    machine = toxicity.fit(docs.where("doc_id < 120"))
    got = toxicity.score(docs, machine).collect()
    assert all((r.score >= toxicity.REJECT_AT) == (r.toxic == 1) for r in got)
    assert toxicity.score(docs, toxicity.fit(docs.limit(0))).where("score > 0.5").isEmpty()


PAGE = """<html><body><header><h1>Site</h1></header><div class="cookie-notice">We use cookies here.</div>
<div class="sidebar"><p>Some long side text that nobody came here to read at all.</p></div><div class="content"><h1>Title</h1>
<p>First para&nbsp;graph &lt;x&gt; with a <a href=x>link</a>, and more text.<ul><li>one<li>two</ul><form><label>Name</label></form>
<script>var t = "</p>";</script></div><div id="comments"><p>I am a reader and I like to comment.</p></div></body>"""


SECTIONS = [words(60 + i, 90) for i in range(4)]


@pytest.mark.parametrize(
    "source,text",
    [
        (PAGE, "Title\n\nFirst para graph <x> with a link, and more text.\n\none\n\ntwo"),
        ("", ""),
        (
            "<body><ul><li><a href=x>Home</a><li><a href=y>News</a></ul><div><h1>A title</h1><div><p>{}<p>{}</div><h2>More</h2>"
            "<div><p>{}<p>{}</div><div><a href=z>Next</a></div></div><a href=u>Up</a> | <a href=v>Down</a></body>".format(*SECTIONS),
            "\n\n".join(["A title", *SECTIONS[:2], "More", *SECTIONS[2:]]),
        ),
        ("plain", "plain"),
        (
            '<div class="layout with-sidebar"><article><h1>T</h1><p>My text.</p></article><div class="sidebar">Side text</div></div>',
            "T\n\nMy text.",
        ),
        ('<div class="content no-sidebar"><p>Some text.</p></div>', "Some text."),
        ('<div class="widget main-widget"><article><p>Words.</p></article></div>', "Words."),
        ('<article><header class="entry-header"><h1>Title</h1></header><p>Text.</p></article>', "Title\n\nText."),
        ("<article>" + "<b>" * 80 + "a<ul><li>x<li>" + "<i>" * 80 + "y<li>z</ul></article>", "a\n\nx\n\ny\n\nz"),
        ('<a title="x>open</a> quote', "open quote"),
    ],
)
def test_main_text_of_pages(source, text):
    assert pages.main_text(source) == text


@pytest.mark.parametrize(
    "run",
    [
        passage_graph.drop_repeated_passages,
        suffix_groups.drop_repeated_bytes,
        near_duplicates.duplicate_groups,
        line_chunks.drop_repeated_chunks,
        fingerprints.edit_resistance,
    ],
)
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], DOCS)).count() == 0
