"""Filter interactions, address verdicts and periodic runs on small rows made up for these tests, against plain Python."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from contactlab.llm import filter_audit, periodic_runs, url_filter

# invented texts: each fails some of the filters short, repetitive, shouting, symbols, copy
LONG = " ".join(f"word{i}" for i in range(120))
TEXTS = [
    LONG, LONG, LONG + " #", "WORD " * 130, "few words", "few words", "", None, LONG.upper(), " \t\n", "é" * 500,
    " ".join(str(i) for i in range(50_000)),
]


def plain_failures(docs: list[tuple]) -> list[set]:
    first: dict[str, int] = {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    found = []
    for doc_id, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search("[#$%&*|]", text),
            "E": doc_id is not None and first[text] < doc_id,
        }
        found.append({k for k, failed in tests.items() if failed})
    return found


def test_filter_audit_matches_running_every_order(spark):
    docs = [(i, t, ["en", None][i % 2], "x") for i, t in enumerate(TEXTS)] + [(None, LONG, "en", "x"), (0, LONG, "en", "x"), (0, "other", "en", "x")]
    labels = [(i, i % 3 % 2, i % 2, "y") for i in range(8)] + [(0, 1, None, "y"), (None, 1, 1, "y")]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, good string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string")
    good, toxic = {i for i, q, _, _ in labels if q == 1} - {None}, {i for i, _, t, _ in labels if t == 1} - {None}
    want = {}
    fails = plain_failures(docs)
    for part in ("en", ""):
        rows = [(d[0], f) for d, f in zip(docs, fails, strict=True) if (d[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            alive = rows
            for step, own in enumerate(order, 1):
                gone, alive = [r for r in alive if own in r[1]], [r for r in alive if own not in r[1]]
                shapley[own] += len(gone)
                want[part, "".join(order), step] = [
                    len(alive), len(gone), sum(own in f for _, f in rows) - len(gone), sum(f == {own} for _, f in rows),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
        for (own_part, order, step), values in want.items():
            if own_part == part:
                values.append(shapley[order[step - 1]])
    got = {(r.part, r.filter_order, r.step): list(r[3:]) for r in filter_audit.audit(table, marks).collect()}
    assert got == want


def test_filter_audit_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(docs, labels).collect() == []


def test_positional_counts_match_counting_bits():
    import numpy as np

    words = np.random.default_rng(3).integers(0, 1 << 32, 1001, dtype=np.uint32)
    for n in (0, 1, 2, 3, 7, 1001):
        assert filter_audit.positional_counts(words[:n]).tolist() == [int((words[:n] >> b & 1).sum()) for b in range(32)]


def plain_runs(words: list[str]) -> list[tuple]:
    found = []
    for p in range(1, len(words) // 2 + 1):
        start = 0
        while start + p < len(words):
            stop = start
            while stop + p < len(words) and words[stop] == words[stop + p]:
                stop += 1
            length, own = stop - start + p, words[start : stop + p]
            smaller = any(own[q:] == own[: length - q] for q in range(1, p))
            if length >= max(12, 2 * p) and not smaller:
                found.append((start, p, length))
            start = stop + 1
    return sorted(found)


def test_periodic_runs_match_brute_force(spark):
    draw = random.Random(5)
    texts = ["", None, " \n", "ha " * 12, "ha " * 11, "a b " * 70 + "b a " * 9, "\u00a0 " * 14, "é  \tè " * 40]
    for n in range(80):
        block = [draw.choice("abcd") for _ in range(draw.choice([1, 2, 5, 9, 17, 40]))]
        text = [draw.choice("ab") for _ in range(draw.randint(0, 60))]
        text += block * draw.randint(1, 6) + block[: draw.randint(0, len(block))]
        texts.append(" ".join(text + [draw.choice("abc") for _ in range(draw.randint(0, 60))] + block * (n % 3)))
    rows = [(i // 2, t, "x") for i, t in enumerate(texts)] + [(None, texts[3], "x"), (1, texts[3], "x")]
    got = periodic_runs.collapse(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    want = []
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        found = plain_runs(words)
        gone = {i for start, p, length in found for i in range(start + p, start + length)}
        want.append((doc_id, text, found, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted([(r.doc_id, r.text, [tuple(x) for x in r.runs], r.collapsed_text) for r in got], key=repr) == sorted(want, key=repr)


def test_one_very_long_periodic_text(spark):
    block = " ".join(f"w{i}" for i in range(30_000))
    docs = spark.createDataFrame([(1, f"start {block} {block} {block} end")], "doc_id long, text string")
    (row,) = periodic_runs.collapse(docs).collect()
    assert [tuple(x) for x in row.runs] == [(1, 30_000, 90_000)] and row.collapsed_text == f"start {block} end"


def test_periodic_runs_of_an_empty_table(spark):
    assert periodic_runs.collapse(spark.createDataFrame([], "doc_id long, text string")).collect() == []


RULES = {"net/": "block", "good.net/en/": "allow", "org/fr/": "allow"}


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented addresses: unwanted ones have digits and hyphens in their host."""
    draw = random.Random(8)

    def word() -> str:
        return "".join(draw.choices("abcdefghijklmnop", k=draw.randint(4, 9)))

    rows = []
    for i in range(1200):
        bad = i % 4 == 0
        host = f"{word()}-{draw.randint(10, 999)}-{word()}.com" if bad else f"{word()}.com"
        rows.append((f"https://{host}/{word()}/{draw.randint(1, 99)}?id={i}", int(bad)))
    return spark.createDataFrame(rows, "url string, blocked int").cache()


def test_trees_judge_addresses_they_never_saw(labelled):
    held_out = F.crc32("url") % 4 == 1
    model = url_filter.fit(labelled.where(~held_out))
    right = url_filter.blocked_probability(labelled.where(held_out), model).agg(
        F.avg(((F.col("blocked_probability") >= 0.5) == (F.col("blocked") == 1)).cast("double"))
    )
    assert right.first()[0] > 0.97


def test_longest_rule_decides_and_trees_judge_the_rest(spark, labelled):
    urls = {
        1: ("https://A.Good.NET/en/x?q=1", "a.good.net", "/en/x", "good.net/en/", "allow"),
        2: ("http://good.net/de/", "good.net", "/de/", "net/", "block"),
        3: ("http://notgood.net/en/", "notgood.net", "/en/", "net/", "block"),
        4: ("http://net?x=/", "net", "", None, "allow"),
        5: ("x://planet.org/fr", "planet.org", "/fr", None, "allow"),
        6: ("x://planet.org/fr/#a", "planet.org", "/fr/", "org/fr/", "allow"),
        7: (None, "", "", None, "allow"),
        8: ("no address", "", "", None, "allow"),
        9: ("https://abcdef-123-ghijk.com/abcd/5?id=3", "abcdef-123-ghijk.com", "/abcd/5", None, "block"),
        10: ("https://long.com/" + "a" * 100_000, "long.com", "/" + "a" * 100_000, None, "allow"),
    }
    pages = spark.createDataFrame([(i, v[0], "x", "y") for i, v in urls.items()], "page_id long, url string, host string, features string")
    got = {r.page_id: r for r in url_filter.judge(pages, RULES, labelled).collect()}
    assert {i: (r.url, r.host, r.path, r.rule, r.verdict) for i, r in got.items()} == urls
    assert {r.features for r in got.values()} == {"y"}


def test_without_labels_of_both_kinds_every_address_gets_the_only_verdict(spark):
    pages = spark.createDataFrame([("http://a.com/",), (None,)], "url string")
    assert {r.verdict for r in url_filter.judge(pages, RULES).collect()} == {"allow"}
    assert url_filter.judge(pages.limit(0), RULES).collect() == []
