"""Secret scanning with corpus-wide ownership frequency.

Patterns find candidate credentials.  How many owners and repositories hold
the same value tells them apart: a value that many owners share is a copied
example, one that stays with few owners looks live.  Random-looking strings
without a telling name around them are reported only when they look live.

Everything is a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.expressions import before, cut, let, text_blocks
from storelens.sources.files import work_dir

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: A long run of word characters; only those with capitals, small letters and digits count.
OPAQUE = r"[A-Za-z0-9_-]{24,}"
MIXED = r"^(?=.*[A-Z])(?=.*[a-z])(?=(?:[^0-9]*[0-9]){3}).*$"

#: (name, pattern, group with the value); the order breaks ties of position.
KINDS = (("assign", ASSIGNMENT, 2), ("access", ACCESS_KEY, 0), ("hex", HEX, 0), ("opaque", OPAQUE, 0))
BASE_KINDS = 3

#: Shortest value of an assignment.
ASSIGNED_LENGTH = 8

#: A value held by so many owners is a copied example.
EXAMPLE_OWNERS = 5
#: So is one that several owners hold in so many repositories.
EXAMPLE_REPOSITORIES = 50

SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _spans(text: Column, kind: int) -> Column:
    """All matches of one kind as ``SPAN`` structs; positions count characters."""
    name, pattern, group = KINDS[kind]
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("values"), F.split(text, pattern, -1).alias("gaps"))

    def placed(x: Column) -> Column:
        steps = F.zip_with(F.slice(x["gaps"], 1, F.size(x["all"])), x["all"], lambda gap, match: F.length(gap) + F.length(match))
        return let(
            before(steps, lambda a, b: a + b),
            lambda starts: F.transform(
                x["all"],
                lambda match, i: let(
                    starts[i] + F.length(x["gaps"][i]),
                    lambda start: F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(match)).alias("end"), x["values"][i].alias("value")),
                ),
            ),
        )

    spans = let(found, placed)
    if name == "assign":
        spans = F.filter(spans, lambda s: F.length(s["value"]) >= ASSIGNED_LENGTH)
    if name == "opaque":
        spans = F.filter(spans, lambda s: s["value"].rlike(MIXED))
    return F.when(text.rlike(pattern), spans.cast(f"array<{SPAN}>")).otherwise(F.array().cast(f"array<{SPAN}>"))


def candidates(text: Column) -> Column:
    """Candidate credentials of a text in order; values are replaced by their SHA-256."""
    text = F.coalesce(text, F.lit(""))
    base = F.concat(*(_spans(text, k) for k in range(BASE_KINDS)))

    def joined(named: Column) -> Column:
        unnamed = F.filter(_spans(text, BASE_KINDS), lambda s: ~F.exists(named, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
        return F.array_sort(F.concat(named, unnamed))

    return F.transform(let(base, joined), lambda s: s.withField("value", F.sha2(s["value"], 256)))


def copied_examples(found: DataFrame) -> DataFrame:
    """Values (``value``, owners, repositories) that are widely copied.

    At least ``EXAMPLE_OWNERS`` owners hold them, or at least two owners in
    ``EXAMPLE_REPOSITORIES`` repositories together.  What a single owner holds
    looks live, however often it is there.

    ``found`` has columns owner, repository and spans.  A repository belongs
    to its owner, so equal names under two owners are two repositories.  Each
    step is summed up in the tasks before its shuffle; a null owner or
    repository is not counted.
    """
    values = found.select("owner", "repository", F.explode(F.array_distinct(F.transform("spans", lambda s: s["value"]))).alias("value"))
    return (
        values.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("value", "owner").agg(F.count("repository").alias("repositories"))
        .groupBy("value").agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories"))
        .where((F.col("owners") >= EXAMPLE_OWNERS) | ((F.col("owners") > 1) & (F.col("repositories") >= EXAMPLE_REPOSITORIES)))
    )


def examples_by_document(found: DataFrame) -> DataFrame:
    """Per document key the values in it that are copied examples (``examples``)."""
    values = found.select("key", F.explode(F.array_distinct(F.transform("spans", lambda s: s["value"]))).alias("value")).distinct()
    return values.join(copied_examples(found), "value").groupBy("key").agg(F.collect_set("value").alias("examples"))


def _scanned(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    return docs.select(
        F.xxhash64("doc_id", "text").alias("key"), "doc_id", F.col(owner).cast("string").alias("owner"), F.col(repository).alias("repository"), candidates(F.col("text")).alias("spans")
    )


def _reported(spans: Column, examples: Column) -> Column:
    """Named kinds always; opaque strings only if they look live."""
    return F.filter(spans, lambda s: (s["kind"] < BASE_KINDS) | ~F.array_contains(examples, s["value"]))


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(name) for name, _, _ in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Credentials in every whole text, live-looking ones told from copied examples.

    Returns per row of ``docs``: doc_id; n_assign, n_access and n_hex;
    base_sha256, the digest of the spans of these kinds; ``spans``, all spans as
    kind:start:end (characters, end exclusive); n_live and n_examples.  Null
    and empty texts have none.  Unless said otherwise every document is a
    repository of its own and its source is the owner.
    """
    work_dir(docs.sparkSession)
    found = _scanned(docs, owner, repository).checkpoint()
    some = found.where(F.size("spans") > 0)
    examples = F.coalesce("examples", F.array().cast("array<string>"))
    rows = found.join(examples_by_document(some), "key", "left").select("doc_id", examples.alias("examples"), _reported(F.col("spans"), examples).alias("spans"))

    def count(test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", test)).cast("long")

    def of_kind(kind: int) -> Column:
        return count(lambda s: s["kind"] == kind).alias(f"n_{KINDS[kind][0]}")

    return rows.select(
        "doc_id",
        *map(of_kind, range(BASE_KINDS)),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        count(lambda s: ~F.array_contains("examples", s["value"])).alias("n_live"),
        count(lambda s: F.array_contains("examples", s["value"])).alias("n_examples"),
    )


def _without(text: Column, spans: Column, examples: Column) -> Column:
    """The text with each span replaced by a mark; overlapping spans become one."""
    def rebuilt(parts: Column) -> Column:
        return let(
            before(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b)),
            lambda done: F.concat(
                F.array_join(
                    F.transform(
                        spans,
                        lambda s, i: F.when(
                            s["start"] >= done[i],
                            F.concat(cut(parts, done[i], s["start"]), F.when(F.array_contains(examples, s["value"]), "[EXAMPLE KEY]").otherwise("[SECRET]")),
                        ).otherwise(""),
                    ),
                    "",
                ),
                cut(parts, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text)),
            ),
        )

    return F.when(F.size(spans) > 0, let(text_blocks(text), rebuilt)).otherwise(text)


def redact_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``docs`` with every reported credential in ``text`` replaced.

    Live-looking values become ``[SECRET]``, copied examples ``[EXAMPLE KEY]``.
    All rows and columns stay; texts without credentials are untouched and
    never shuffled.
    """
    work_dir(docs.sparkSession)
    some = _scanned(docs, owner, repository).where(F.size("spans") > 0).checkpoint()
    suspicious = F.size(candidates(F.col("text"))) > 0
    known = examples_by_document(some).withColumnRenamed("key", "_key").withColumnRenamed("examples", "_examples")
    examples = F.coalesce("_examples", F.array().cast("array<string>"))
    marked = (
        docs.where(suspicious)
        .withColumn("_key", F.xxhash64("doc_id", "text"))
        .join(known, "_key", "left")
        .withColumn("_examples", examples)
        .withColumn("_spans", _reported(candidates(F.col("text")), F.col("_examples")))
        .withColumn("text", _without(F.col("text"), F.col("_spans"), F.col("_examples")))
    )
    return docs.where(~suspicious).unionByName(marked.select(docs.columns))
