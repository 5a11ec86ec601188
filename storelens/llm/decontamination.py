"""Benchmark decontamination with a positional inverted index of the corpus.

Index: for every word that some benchmark item uses, its postings (document
and position) are stored once.  Search: each window of an item is looked up by
its rarest words.  A posting at position p of the item's word q would put the
item's first word at p - q; where the lists of all the rarest words of a
window agree on that offset, the item's other words are looked up there too,
and runs of matches as long as a window are exact phrase matches.  Rare words
of one item that lie close together in any order are proximity matches.

Everything is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.storage import stored

#: Consecutive words that count as a copied passage.
WINDOW = 13

#: Words by which a window is looked up: its rarest in the corpus.
RAREST = 3

#: Rare words of an item this close together are a proximity match.
NEAR_WORDS = 2 * WINDOW

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text: digits, letters and non-ASCII characters, A-Z as a-z."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def item_words(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """One row per word of each item: item, item_key, n, q (position) and term."""
    key = F.xxhash64(F.col(item), F.col(text))
    words = benchmark.select(F.col(item).alias("item"), key.alias("item_key"), words_of(F.col(text)).alias("words")).distinct()
    return words.select("item", "item_key", F.size("words").alias("n"), F.posexplode("words").alias("q", "term"))


def build_index(docs: DataFrame, terms: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store and return the postings (doc, term, pos) of all ``terms`` in the corpus.

    ``doc`` is a hash of key and text, so null and repeated keys do no harm.
    """
    tokens = docs.select(F.xxhash64(F.col(key), F.col(text)).alias("doc"), F.posexplode(words_of(F.col(text))).alias("pos", "term"))
    return stored(tokens.join(terms.select("term").distinct(), "term").select("doc", F.xxhash64("term").alias("term"), "pos"), "postings")


def _window_length(n: Column) -> Column:
    return F.least(n, F.lit(WINDOW))


def rarest_words(words: DataFrame, postings: DataFrame) -> DataFrame:
    """The words (item_key, q, term, needed) by which some window is looked up."""
    frequency = postings.groupBy("term").agg(F.count("*").alias("frequency"))
    ranked = words.join(frequency, "term", "left").select("*", F.explode(F.sequence(F.greatest(F.lit(0), F.col("q") - WINDOW + 1), F.least("q", F.greatest(F.lit(0), F.col("n") - WINDOW)))).alias("window"))
    order = Window.partitionBy("item_key", "window").orderBy(F.coalesce("frequency", F.lit(0)), "q")
    return (
        ranked.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= RAREST)
        .select("item_key", "q", "term", F.least(_window_length(F.col("n")), F.lit(RAREST)).alias("needed"))
        .distinct()
    )


def phrase_matches(anchors: DataFrame, words: DataFrame, postings: DataFrame) -> DataFrame:
    """Longest exact matches: doc, item_key, start and end (positions, end exclusive)."""
    aligned = (
        anchors.groupBy("doc", "item_key", (F.col("pos") - F.col("q")).alias("offset"))
        .agg(F.count("*").alias("found"), F.first("needed").alias("needed"))
        .where("found >= needed")
        .select("doc", "item_key", "offset")
    )
    aligned = stored(aligned, "aligned")
    expected = aligned.join(words.select("item_key", "n", "q", "term"), "item_key").select(
        "doc", "item_key", "offset", "n", "q", "term", (F.col("offset") + F.col("q")).alias("pos")
    )
    there = postings.join(aligned.select("doc").distinct(), "doc", "left_semi").distinct()
    by_place = Window.partitionBy("doc", "item_key", "offset").orderBy("q")
    return (
        expected.join(there, ["doc", "pos", "term"])
        .withColumn("run", F.col("q") - F.row_number().over(by_place))
        .groupBy("doc", "item_key", "offset", "run")
        .agg(F.min("pos").alias("start"), (F.max("pos") + 1).alias("end"), F.first("n").alias("n"))
        .where(F.col("end") - F.col("start") >= _window_length(F.col("n")))
        .select("doc", "item_key", "start", "end")
    )


def proximity_matches(anchors: DataFrame) -> DataFrame:
    """Items with ``RAREST`` rare words within ``NEAR_WORDS`` words: doc, item_key."""
    ahead = Window.partitionBy("doc", "item_key").orderBy("pos").rangeBetween(0, NEAR_WORDS - 1)
    close = anchors.withColumn("close", F.size(F.collect_set("term").over(ahead)))
    return close.where(F.col("close") >= RAREST).select("doc", "item_key").distinct()


def covered_words(matches: DataFrame) -> DataFrame:
    """Distinct positions inside the matches of each document: doc, n_hit."""
    before = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.coalesce(F.max("end").over(before), F.lit(0))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", "seen"))
    return matches.select("doc", "start", "end").distinct().withColumn("seen", seen).groupBy("doc").agg(F.sum(fresh).alias("n_hit"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document is copied from benchmark items.

    A window is ``WINDOW`` consecutive words of an item, or all words of a
    shorter one.  Returns per row of ``docs``: doc_id, n_words, n_hit (words
    inside occurring windows), n_items and items_sha256 (items with occurring
    windows), contaminated (at least a twentieth of the words are hit) and
    n_near_items (items with a proximity match).  Null, empty and wordless
    texts have no words and no hits; items without words match nothing; an
    item with a null id adds hits but is not listed.
    """
    words = stored(item_words(benchmark), "items")
    postings = build_index(docs, words)
    words = words.withColumn("term", F.xxhash64("term"))
    anchors = postings.join(stored(rarest_words(words, postings), "rarest"), "term").repartition("doc", "item_key")
    matches = phrase_matches(anchors, words, postings)
    names = words.select("item_key", F.col("item").cast("string").alias("item")).distinct()
    listed = matches.select("doc", "item_key").distinct().join(names, "item_key").groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("items"))
    near = proximity_matches(anchors).groupBy("doc").agg(F.count("*").alias("near"))
    found = covered_words(matches).join(listed, "doc", "full").join(near, "doc", "full")
    n_words, n_hit = F.col("n_words"), F.col("n_hit")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
        .join(found, "doc", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), items.alias("items"), F.coalesce("near", F.lit(0)).alias("n_near_items"))
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            ((n_hit > 0) & (20 * n_hit >= n_words)).alias("contaminated"),
            "n_near_items",
        )
    )
