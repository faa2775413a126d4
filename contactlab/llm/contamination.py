"""Finding benchmark questions in a corpus, also when their numbers, names or units were changed.

Numbers, names and units become typed placeholders, so a question and its
re-parameterised copies share one template.  Windows of ``WINDOW`` template
words of the corpus are joined with those of the benchmark by hash.  A match
counts only if the changed values are consistent: wherever the item repeats a
value, the document must repeat its own value too.  Windows made mostly of such
values, and items shorter than a window, match word for word; an item that has
no other windows matches by the template of its whole text as well.  DataFrame
expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactlab.llm.texts import saved

WINDOW = 8
#: A window with fewer plain words matches word for word only, or it would match any text with numbers and names.
PLAIN_WORDS = 5
#: Share of an item's windows that must be found in a document.
SHARE = 0.5
#: With at most this many benchmark windows (24 bytes each) they are sent to every task; with more, both sides shuffle.
MAX_BROADCAST_WINDOWS = 2_000_000

NAME, NUMBER, UNIT = "\u0001", "\u0002", "\u0003"
#: Begins a capitalised word that may be a name or just the first of its sentence.
FIRST = "\u0004"
#: Words that begin sentences so often that a capital elsewhere, as in a title, makes no name of them.
OPENERS = (
    "a an the this that these those i you he she it we they his her its my our your their there here if when while where "
    "what which who whose whom why how is are was were do does did can could will would should may must has have had in "
    "on at by for from to of with as and or but not no yes so then each every all some one two after before during"
).split()
UNITS = (
    "mm cm dm m km in ft yd mi inches feet yards miles meters metres kilometers kilometres mg g kg t lb lbs oz grams "
    "kilograms pounds ounces tons ml cl l liters litres gallons ms s sec seconds min minutes h hours days weeks months "
    "years percent dollars euros rupees yen yuan pesos francs cents usd eur gbp kb mb gb tb hz khz mhz ghz w kw mw v kv a ma j kj cal kcal mph kmh"
).split()


def marked(text: Column) -> Column:
    """``text`` in lower case; each name, number and unit starts with the character of its type.

    A name is a capitalised word that does not begin a sentence; one that may
    begin a sentence starts with ``FIRST``.  A unit is a unit's word after a
    number.
    """
    numbers = F.regexp_replace(text, "(\\d)[.,](?=\\d)", "$1")
    numbers = F.regexp_replace(numbers, f"(\\d) ?((?i:{'|'.join(UNITS)}))(?![\\p{{L}}\\d])", f"$1 {UNIT}$2")
    text = F.when(text.rlike("\\d"), F.regexp_replace(numbers, "\\d+", f" {NUMBER}$0 ")).otherwise(text)
    text = F.regexp_replace(text, " (?<=[\\p{Ll},;] )(?=\\p{Lu}\\p{Ll})", f" {NAME}")
    return F.lower(F.regexp_replace(text, f"(?=\\p{{Lu}}\\p{{Ll}})(?<![\\p{{L}}{NAME}{UNIT}])", FIRST))


def _is_slot(word: Column) -> Column:
    return word < F.lit("\u0004")


def _joined_hashes(reach: int) -> Column:
    """Hash of each element of ``hashes`` with the one ``reach`` places on."""
    return F.transform("hashes", lambda h, i: F.xxhash64(h, F.get("hashes", i + reach)))


def marked_words(texts: DataFrame, key: str) -> DataFrame:
    """``key`` and the marked ``words`` of each text.

    The first word of a sentence is a name where the text has it as a name
    inside a sentence too.
    """
    rows = texts.select(key, marked(F.col("text")).alias("marked")).select(
        key, F.array_remove(F.split("marked", "[^a-z\u0001-\u0004\\p{L}\\p{M}\\p{Nd}]+"), "").alias("words")
    )
    inside = F.filter("words", lambda w: w.startswith(NAME))
    first = F.transform(F.filter("words", lambda w: w.startswith(FIRST)), lambda w: F.translate(w, FIRST, NAME))
    openers = F.array(*[F.lit(NAME + w) for w in OPENERS])
    rows = rows.select(key, "words", F.array_except(F.array_intersect(first, inside), openers).alias("names"))
    plain = F.transform("words", lambda w: F.when(w.startswith(FIRST), F.translate(w, FIRST, "")).otherwise(w))
    named = F.transform(
        "words",
        lambda w: F.when(~w.startswith(FIRST), w)
        .when(F.array_contains("names", F.translate(w, FIRST, NAME)), F.translate(w, FIRST, NAME))
        .otherwise(F.translate(w, FIRST, "")),
    )
    return rows.select(key, F.when(F.size("names") == 0, plain).otherwise(named).alias("words"))


def _exact_hash(start: Column, length: int | Column) -> Column:
    """Hash of ``length`` of the ``words`` from place ``start`` on, values included and types left out."""
    return F.xxhash64(F.translate(F.array_join(F.slice("words", start + 1, length), " "), NAME + NUMBER + UNIT, ""))


def _long_hash(at: Column, length: int) -> Column:
    """Hash of the template of ``length`` words from place ``at`` on, put together from those of ``WINDOW`` words."""
    parts = [*range(0, length - WINDOW, WINDOW), length - WINDOW]
    return F.xxhash64(F.lit(length), *[F.get("hashes", at + part) for part in parts])


def windows(texts: DataFrame, key: str, lengths: list[int] = ()) -> DataFrame:
    """``key``, place ``at``, ``reach`` (words) and ``hash`` of each window of ``WINDOW`` words.

    The hash is that of the template, or of the words themselves where fewer
    than ``PLAIN_WORDS`` are plain; from such a place, the templates of the given
    longer ``lengths`` are hashed too.  Template hashes of one, two, four and eight
    words build on each other.  The outer form of explode keeps the optimizer
    from testing the hashes on the raw text.
    """
    template = F.transform("words", lambda w: F.xxhash64(F.when(_is_slot(w), F.left(w, F.lit(1))).otherwise(w)))
    places = F.filter(F.transform("words", lambda w, i: F.when(_is_slot(w), i)), lambda i: i.isNotNull())
    rows = marked_words(texts, key).select(key, "words", template.alias("hashes"), places.alias("places"))
    for reach in (1, 2, 4):
        rows = rows.select(key, "words", "places", _joined_hashes(reach).alias("hashes"))
    # a window has too many placeholders if it holds one and the next but ``more``
    more = WINDOW - PLAIN_WORDS
    ranges = F.transform("places", lambda p, k: F.struct((F.get("places", k + more) - WINDOW + 1).alias("from"), p.alias("to")))
    dense = F.filter(ranges, lambda x: x["from"] <= x["to"])
    exact = F.array_distinct(F.flatten(F.transform(dense, lambda x: F.sequence(F.greatest(x["from"], F.lit(0)), x["to"]))))
    last = F.size("hashes") - WINDOW
    rows = rows.select(key, "words", "hashes", F.filter(exact, lambda at: at <= last).alias("exact"))
    plain = F.array_except(F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>")), "exact")

    def window(at: Column, reach: int, value: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(reach).alias("reach"), value.alias("hash"))

    def whole(n: int) -> Column:
        # beyond the last place a shorter text would give a hash too
        starts = F.filter("exact", lambda at: at <= F.size("words") - n)
        return F.transform(starts, lambda at: window(at, n, _long_hash(at, n)))

    found = F.concat(
        F.transform(plain, lambda at: window(at, WINDOW, F.get("hashes", at))),
        F.transform("exact", lambda at: window(at, WINDOW, _exact_hash(at, WINDOW))),
        *map(whole, lengths),
    )
    return rows.select(key, F.explode_outer(found).alias("window")).select(key, "window.*").where("hash IS NOT NULL")


def short_windows(texts: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """``key``, place ``at``, ``reach`` and ``hash`` of each run of words of the given lengths."""
    def runs(n: int) -> Column:
        return F.transform(
            "words",
            lambda _, at: F.when(
                at <= F.size("words") - n, F.struct(at.alias("at"), F.lit(n).alias("reach"), _exact_hash(at, n).alias("hash"))
            ),
        )

    rows = marked_words(texts, key).select(key, F.explode_outer(F.concat(*map(runs, lengths))).alias("window"))
    return rows.select(key, "window.*").where("hash IS NOT NULL")


def slots(texts: DataFrame, key: str) -> DataFrame:
    """``key`` and the place and value of every placeholder of each text, as the array ``slots``."""
    placed = F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("value")))
    return marked_words(texts, key).select(key, F.filter(placed, lambda s: _is_slot(s["value"])).alias("slots"))


def _slots_in_window(at: str) -> Column:
    inside = F.filter("slots", lambda s: (s["at"] >= F.col(at)) & (s["at"] < F.col(at) + F.col("reach")))
    return F.coalesce(F.transform(inside, lambda s: s["value"]), F.array().cast("array<string>"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Returned are ``doc_id``, ``item_id``,
    ``share`` (of the item's windows found, at least the given one) and
    ``changed`` (whether values differ from the item's).

    Rows with a NULL id or text never match, and neither do items without a
    word.  An item with fewer than ``WINDOW`` words is found wherever its words
    stand in a row; one of a single word thus in every document with that word.
    Rows repeated in either table count once.  Items with one text are all
    reported.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    item_windows = (
        windows(items, "item_id")
        .withColumnRenamed("at", "item_at")
        .join(slots(items, "item_id"), "item_id")
        .select("item_id", "item_at", "reach", "hash", _slots_in_window("item_at").alias("item_slots"))
        .withColumn("exact", F.size("item_slots") > WINDOW - PLAIN_WORDS)
        # values that are equal anyway need no comparison
        .withColumn("item_slots", F.when(F.col("exact"), F.array().cast("array<string>")).otherwise(F.col("item_slots")))
    )
    # a question full of values has no template window, so its whole template stands for it
    dense = item_windows.groupBy("item_id").agg(F.every("exact").alias("dense")).where("dense").select("item_id")
    whole_items = (
        slots(items, "item_id").join(dense, "item_id").join(marked_words(items, "item_id").select("item_id", F.size("words").alias("n")), "item_id")
        .where((F.col("n") > WINDOW) & (F.col("n") - F.size("slots") >= PLAIN_WORDS))
    )
    long = sorted(r.n for r in whole_items.select("n").distinct().collect())
    if long:
        whole = windows(items, "item_id", long).where("at = 0").join(whole_items, "item_id").where("reach = n")
        # its own place keeps it apart from the window that starts the item
        item_windows = item_windows.unionByName(
            whole.select("item_id", F.lit(-1).alias("item_at"), "reach", "hash", F.col("slots.value").alias("item_slots"), F.lit(False).alias("exact"))
        )
    short = marked_words(items, "item_id").where(F.size("words").between(1, WINDOW - 1))
    lengths = sorted(r[0] for r in short.select(F.size("words")).distinct().collect())
    if lengths:
        no_slots = F.array().cast("array<string>").alias("item_slots")
        whole = short.select("item_id", F.lit(0).alias("item_at"), F.size("words").alias("reach"), _exact_hash(F.lit(0), F.size("words")).alias("hash"), no_slots, F.lit(True).alias("exact"))
        item_windows = item_windows.unionByName(whole)
    totals = item_windows.groupBy("item_id").agg(
        F.countDistinct("item_at").alias("n_windows"), F.countDistinct(F.when(~F.col("exact"), F.col("item_at"))).alias("n_templates")
    )
    few = item_windows.limit(MAX_BROADCAST_WINDOWS + 1).count() <= MAX_BROADCAST_WINDOWS
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    places = windows(texts, "doc_id", long)
    if lengths:
        places = places.unionByName(short_windows(texts, "doc_id", lengths))
    places = places.withColumnRenamed("at", "doc_at").drop("reach")
    hits = saved(places.join(F.broadcast(item_windows) if few else item_windows, "hash").drop("hash"), "benchmark-hits")
    # only documents that match where the item has placeholders are read again for their own values
    to_read = hits.where(F.size("item_slots") > 0).select("doc_id").distinct()
    matched = hits.join(slots(texts.join(to_read, "doc_id", "left_semi"), "doc_id"), "doc_id", "left").select(
        "doc_id", "item_id", "doc_at", "item_at", "exact", "item_slots", _slots_in_window("doc_at").alias("doc_slots")
    )
    pairs = F.transform("item_slots", lambda w, i: F.struct(w.alias("item"), F.get("doc_slots", i).alias("doc")))
    # a copy of an item keeps one distance between its places there and in the document
    copies = (
        matched.select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"), "item_at", "exact", pairs.alias("pairs"))
        .groupBy("doc_id", "item_id", "shift")
        .agg(F.collect_set(F.struct("item_at", "exact")).alias("found"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
        .where(F.size("pairs") == F.size(F.array_distinct(F.col("pairs.item"))))
    )
    # other values break the exact windows, so templates alone can show a copy too
    n_templates_found = F.size(F.filter("found", lambda w: ~w["exact"]))
    found_share = F.greatest(F.col("n_found") / F.col("n_windows"), F.try_divide("n_templates_found", "n_templates"))
    return (
        copies.groupBy("doc_id", "item_id")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"),
            F.max(F.exists("pairs", lambda p: p["item"] != p["doc"])).alias("changed"),
        )
        .select("doc_id", "item_id", "changed", F.size("found").alias("n_found"), n_templates_found.alias("n_templates_found"))
        .join(totals, "item_id")
        .select("doc_id", "item_id", found_share.alias("share"), "changed")
        .where(F.col("share") >= share)
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all else is kept as it is."""
    leaks = find_leaks(docs, benchmark, share).select("doc_id").distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["doc_id"], "left_anti")
