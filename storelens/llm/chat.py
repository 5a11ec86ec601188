"""Chat formatting of reply trees.

Messages that answer each other form trees.  Self-joins that double their
reach each time find every message's depth and the score of the branch above
it, so a tree of depth d takes log2(d) joins.  The best branches are chosen at
their leaves, walked back to the root the same way, and each is written as one
conversation.  Control strings inside roles and texts are escaped with a
backslash and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.expressions import before, cut, let, text_blocks
from storelens.llm.storage import stored
from storelens.operators.sequences import with_previous
from storelens.sources.files import work_dir

END = "<|end|>"
#: Characters that would start a control string of this or another common chat template.
CONTROL = r"\\|<(?=\||/?s>|<SYS>)|\[(?=/?INST\])"
TRAINED_ROLE = "assistant"

#: Turns of a conversation that one task handles together: two to this power.
PIECE_BITS = 12


def escaped(text: Column, control: str = CONTROL) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"(?:{control})", r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def linear_replies(turns: DataFrame) -> DataFrame:
    """A table of turns as reply trees: each turn answers the one before it.

    Turns are ordered by ``turn`` (nulls first), then role and text; repeated
    rows stay, rows without a conv_id do not.  All branches score 0.  Turns are
    sorted over all tasks, so a long conversation is spread over many.
    """
    order = ["conv_id", "turn", "role", "text"]
    ordered = turns.where("conv_id IS NOT NULL").select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ordered.withColumn("message", F.monotonically_increasing_id()), "turns")
    bucket = F.shiftright("message", PIECE_BITS)
    linked = with_previous(placed.select("conv_id", "message", "role", "text"), "conv_id", ["message"], ["message"], bucket)
    return linked.select("conv_id", "message", F.col("prev_message").alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of every conversation.

    ``messages`` has conv_id, message (unique in it), parent and score.  A
    branch's score is the sum over its messages, nulls as 0; ties go to the
    smaller leaf.  A message whose parent is missing is a root; messages that
    answer each other in a circle are on no path, nor are rows without a
    conv_id.  Every step is written before the next one.  Returns conv_id,
    leaf, message and depth.
    """
    work_dir(messages.sparkSession)
    nodes = messages.select("conv_id", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select("conv_id", F.col("message").alias("parent"), F.lit(True).alias("known"))
    up = F.when(F.col("known"), F.col("parent")).alias("up")
    reach = nodes.join(known, ["conv_id", "parent"], "left").select("conv_id", "message", up, F.col("score").alias("total"), F.lit(1).alias("depth")).checkpoint()
    jumps, rounds = [reach], max(1, nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 1).bit_length()
    while len(jumps) <= rounds and not reach.where("up IS NOT NULL").isEmpty():
        above = reach.select("conv_id", F.col("message").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("depth").alias("further"))
        further = reach.where("up IS NOT NULL").join(above, ["conv_id", "up"], "left").select(
            "conv_id", "message", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"), (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth")
        )
        reach = reach.where("up IS NULL").unionByName(further).checkpoint()  # most branches are short and done early
        jumps.append(reach)
    rooted = reach.where("up IS NULL")
    answered = nodes.select("conv_id", F.col("parent").alias("message")).where("message IS NOT NULL").distinct()
    order = Window.partitionBy("conv_id").orderBy(F.desc("total"), "message")
    leaves = rooted.join(answered, ["conv_id", "message"], "left_anti").withColumn("place", F.row_number().over(order)).where(F.col("place") <= branches)
    paths = leaves.select("conv_id", F.col("message").alias("leaf"), "message").checkpoint()
    for jump in reversed(jumps[:-1]):
        above = paths.join(jump.where("up IS NOT NULL"), ["conv_id", "message"]).select("conv_id", "leaf", F.col("up").alias("message"))
        paths = paths.unionByName(above).checkpoint()
    return paths.join(reach.select("conv_id", "message", "depth"), ["conv_id", "message"])


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Each chosen branch as one text, with the character spans to train on.

    A turn is written ``<|role|>text<|end|>``; null roles and texts are empty.
    Returns conv_id, leaf, ``formatted`` and ``loss_spans``, which cover the
    texts of the assistant.
    """
    turns = best_branches(messages, branches).join(messages.select("conv_id", "message", "role", "text"), ["conv_id", "message"])
    head = F.concat(F.lit("<|"), escaped(F.col("role"), CONTROL + r"|\|"), F.lit("|>"))
    turn = F.struct("depth", (F.col("role").eqNullSafe(TRAINED_ROLE)).alias("trained"), head.alias("head"), escaped(F.col("text")).alias("text"))
    rows = turns.groupBy("conv_id", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    lengths = F.transform("turns", lambda t: F.length(t["head"]) + F.length(t["text"]) + len(END))

    def span(turn: Column, start: Column) -> Column:
        first = start + F.length(turn["head"])
        return F.struct(turn["trained"].alias("trained"), first.alias("start"), (first + F.length(turn["text"])).alias("end"))

    spans = let(before(lengths, lambda a, b: a + b), lambda starts: F.zip_with("turns", starts, span))
    return rows.select(
        "conv_id",
        "leaf",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["trained"]), lambda s: F.struct(s["start"], s["end"])).alias("loss_spans"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold: counts and digests of turns and trained text."""
    pattern = r"(?s)<\|(.*?)\|>(.*?)<\|end\|>"
    part = lambda group: F.regexp_extract_all("formatted", F.lit(pattern), F.lit(group))
    turns = F.zip_with(part(1), part(2), lambda role, text: F.concat(unescaped(role), F.lit("\n"), unescaped(text), F.lit("\n")))
    trained = let(text_blocks(F.col("formatted")), lambda blocks: F.array_join(F.transform("loss_spans", lambda s: unescaped(cut(blocks, s["start"], s["end"]))), ""))
    return formatted.select("conv_id", turns.alias("turns"), trained.alias("trained"), F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
