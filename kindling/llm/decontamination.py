"""Documents that hold benchmark questions, also with other numbers, names or units in them.

Texts become templates: numbers, capitalised words and units after numbers turn
into typed placeholders.  Windows of template words are hash-joined with those
of the benchmark, and so are windows of the words as they are, in lower case,
which finds copies in any case.  A question counts as found when enough of its
windows occur and each of its values stands for one value of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindling.llm.grouping import bound, id_texts, sent_if_small, written

#: Units that become placeholders where they follow a number.
UNITS = (
    "mm cm m km in ft yd mi mile miles mg g kg t oz lb lbs ml l litre litres liter liters gal "
    "s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros pound pounds percent degree degrees"
).split()
#: Marks before capitalised words and units; both count as letters, so they stay part of the word.
NAME, UNIT = "ª", "º"


def marked_words(text: Column) -> Column:
    """A text's words in lower case, capitalised words and units marked, separated by single spaces."""
    names = F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<![\p{L}\p{N}])", NAME)
    joined = F.regexp_replace(F.lower(names), r"(?<=[0-9])[.,:/](?=[0-9])", "")
    plain = F.trim(F.regexp_replace(joined, r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(plain, rf"(?<=[0-9] )(?=(?:{'|'.join(UNITS)})(?: |$))", UNIT)


def template(marked: Column) -> Column:
    """Marked words with every number, capitalised word and unit replaced by its placeholder, as an array."""
    values = F.regexp_replace(marked, rf"(?<=[{NAME}{UNIT}])[^ ]+", "")
    return F.split(F.regexp_replace(values, "[0-9]+", "0"), " ")


def unmarked(marked: Column) -> Column:
    """The words as they are, as an array."""
    return F.split(F.replace(F.replace(marked, F.lit(NAME), F.lit("")), F.lit(UNIT), F.lit("")), " ")


def names_in(text: Column) -> Column:
    """Words in lower case that stand capitalised in the middle of a sentence; they are names wherever they stand."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{Ll},;] (\p{Lu}\p{Ll}[\p{L}\p{N}]*)"), 1), lambda n: F.lower(n))


def window_hashes(words: Column, size: int) -> Column:
    """Hashes of all windows of ``size`` words, by position; none for shorter texts."""

    def hashes(w: Column) -> Column:
        positions = F.sequence(F.lit(1), F.greatest(F.size(w) - size + 1, F.lit(1)))
        return F.when(F.size(w) >= size, F.transform(positions, lambda i: F.xxhash64(F.slice(w, i, size))))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), hashes)


def _both_windows(texts: DataFrame, keys: list[str], size: int) -> DataFrame:
    """``at, hash, exact`` of all windows of ``marked``, as templates and with the words as they are (``exact``)."""
    marked = F.col("marked")
    # exploded where they are made: a filter for empty arrays would make them all again
    hashes = F.arrays_zip(window_hashes(template(marked), size), window_hashes(unmarked(marked), size))
    rows = texts.select(*keys, F.posexplode(hashes).alias("at", "hashes")).select(*keys, "at", "hashes.*").toDF(*keys, "at", "filled", "plain")
    rows = rows.select(*keys, "at", F.posexplode(F.array("filled", "plain")).alias("kind", "hash"))
    return rows.select(*keys, "at", "hash", (F.col("kind") == 1).alias("exact"))


def _short_items(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """``doc_id, item_id`` where all of an item's words, fewer than a window has, stand together, symbols included."""

    def words(text: Column) -> Column:
        return F.split(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), " ")

    few = benchmark.where(F.size(F.split(marked_words(F.col("text")), " ")) < window).where(F.trim("text") != "")
    few = few.select("item_id", words(F.col("text")).alias("words"))
    few = written(few.select("item_id", F.size("words").alias("size"), F.xxhash64(F.transform("words", lambda w: F.xxhash64(w))).alias("hash")).distinct())
    found = docs.sparkSession.createDataFrame([], f"doc_id long, item_id {benchmark.schema['item_id'].dataType.simpleString()}")
    for (size,) in few.select("size").distinct().collect():
        held = docs.select("doc_id", F.explode(window_hashes(words(F.col("text")), size)).alias("hash"))
        found = found.unionByName(held.join(sent_if_small(few.where(F.col("size") == size)), "hash").select("doc_id", "item_id"))
    return found.distinct()


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    coverage: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id, item_id, share, n_changed`` for every benchmark item that a document holds.

    ``share`` is the share of the item's windows found in the document, at least
    ``coverage``.  ``n_changed`` counts the item's numbers, names and units that
    have another value in the document; equal values must have been changed
    alike.  Copies without changed names are found in any case; punctuation
    doesn't matter.  An item whose windows are mostly placeholders is only found
    with its own values, and one of fewer than ``window`` words where exactly its
    words and symbols stand together.

    ``benchmark`` has ``item_id, text``.  Rows with a null id, and null and empty
    texts, neither hold nor are anything.  Repeated rows count once; other
    columns are ignored.
    """
    docs = id_texts(docs, id_column, text_column).where(F.col("text").isNotNull())
    benchmark = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    items = benchmark.select("item_id", marked_words(F.col("text")).alias("marked"), names_in(F.col("text")).alias("names"))
    words = items.select("item_id", template(F.col("marked")).alias("words"))
    windows = _both_windows(items, ["item_id"], window).join(words, "item_id")
    fixed = F.filter(F.slice("words", F.col("at") + 1, window), lambda w: ~w.isin("0", NAME, UNIT))
    windows = windows.withColumn("telling", F.size(fixed) * 2 >= window)
    told = F.max("telling").over(Window.partitionBy("item_id"))
    windows = windows.withColumn("told", told).where("telling or not told and exact")
    windows = written(windows.select("item_id", "at", "hash").distinct())
    sizes = windows.groupBy("item_id").agg(F.countDistinct("at").alias("n_windows"))

    searched = _both_windows(docs.select("doc_id", marked_words(F.col("text")).alias("marked")), ["doc_id"], window)
    hits = searched.select("doc_id", F.col("at").alias("place"), "hash").join(sent_if_small(windows), "hash")
    placed = hits.groupBy("doc_id", "item_id", (F.col("place") - F.col("at")).alias("shift")).agg(F.collect_set("at").alias("found"))
    parts = F.collect_list(F.struct("shift", "found")).alias("parts")
    pairs = placed.groupBy("doc_id", "item_id").agg(F.max_by("shift", F.struct(F.size("found"), "shift")).alias("best"), parts)
    n_found = F.size(F.array_distinct(F.flatten(F.transform("parts", lambda p: p["found"]))))
    pairs = pairs.join(sizes, "item_id").withColumn("share", n_found / F.col("n_windows"))
    # words may have been added or left out between two windows of one copy
    near = F.filter("parts", lambda p: F.abs(p["shift"] - F.col("best")) <= window).alias("parts")
    pairs = written(pairs.where(F.col("share") >= coverage).select("doc_id", "item_id", "share", near))

    held = docs.join(sent_if_small(pairs), "doc_id").select("doc_id", "item_id", "share", "parts", unmarked(marked_words(F.col("text"))).alias("here"))
    held = held.join(items.select("item_id", "names", F.split("marked", " ").alias("own")), "item_id")
    slots = F.array_distinct(
        F.flatten(
            F.transform(
                "parts",
                lambda part: F.transform(
                    F.array_distinct(F.flatten(F.transform(part["found"], lambda at: F.sequence(at, at + window - 1)))),
                    lambda i: F.struct(F.get("own", i).alias("old"), F.get("here", (i + part["shift"]).cast("int")).alias("new")),
                ),
            )
        )
    )

    def bare(slot: Column) -> Column:
        return F.translate(slot["old"], NAME + UNIT, "")

    is_value = rf"^(?:[0-9]+|{UNIT}.*)$"
    slots = F.filter(slots, lambda s: s["old"].rlike(is_value) | F.array_contains("names", bare(s)))
    slots = F.array_distinct(F.transform(slots, lambda s: F.struct(bare(s).alias("old"), s["new"].alias("new"))))
    held = held.select("doc_id", "item_id", "share", slots.alias("slots"))
    old = F.array_distinct(F.transform("slots", lambda s: s["old"]))
    changed = F.filter("slots", lambda s: s["old"] != s["new"])
    found = held.where(F.size(old) == F.size("slots")).select("doc_id", "item_id", "share", F.size(changed).alias("n_changed"))
    short = _short_items(docs, benchmark, window).select("doc_id", "item_id", F.lit(1.0).alias("share"), F.lit(0).alias("n_changed"))
    return found.unionByName(short).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.max("n_changed").alias("n_changed"))


def benchmark_leaks(spark, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with that item."""
    docs, benchmark = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return contaminated(docs, benchmark)
