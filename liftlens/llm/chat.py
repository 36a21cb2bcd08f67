"""Chat transcripts for training, from trees of replies.

A message may have several replies, so each path from a first message to a leaf is one possible
conversation.  Paths are found by self-joins that double in length each time, ranked within their
tree by the mean score of their messages, and written with a template:

    <|im_start|>ROLE
    TEXT<|im_end|>

Control strings inside a text are escaped by a backslash after their ``<`` and restored on reading,
whatever backslashes the text has itself.  The loss mask lists where assistant texts stand.

A message whose parent is not in the same tree is a first one.  Where messages answer each other in a circle,
the one with the smallest id is the first.
NULL roles and texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from liftlens.llm.storage import written

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _role_line(role: Column) -> Column:
    """A role as one line: percent signs and line breaks are percent-encoded."""
    return F.replace(F.replace(escaped(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _without_circles(links: DataFrame) -> DataFrame:
    """``links`` from ``message_id`` up ``to`` its parent, less that of the smallest message of each circle."""
    if links.where("to >= message_id").isEmpty():  # ids that only fall cannot come round
        return links
    longest = links.groupBy("tree_id").count().agg(F.max("count")).first()[0]
    # `least` is the smallest message passed; whoever can still jump after more steps than its tree has links
    # lands in a circle, and the messages of a circle land on all of it
    jumps, step = links.withColumn("least", F.col("message_id")), 1
    while step <= longest and not jumps.isEmpty():
        next_jumps = jumps.select("tree_id", F.col("message_id").alias("to"), F.col("to").alias("far"),
                                  F.col("least").alias("further"))
        jumps = written(jumps.join(next_jumps, ["tree_id", "to"]).select(
            "tree_id", "message_id", F.col("far").alias("to"), F.least("least", "further").alias("least")), "circles")
        step *= 2
    circles = jumps.select("tree_id", F.col("to").alias("message_id")).distinct()
    first = jumps.where("message_id = least").join(circles, ["tree_id", "message_id"], "left_semi")
    return written(links.join(first, ["tree_id", "message_id"], "left_anti").select(links.columns), "replies")


def paths(messages: DataFrame) -> DataFrame:
    """``tree_id``, ``leaf_id``, ``message_id`` and ``up`` (steps from the leaf) for all messages of all paths."""
    own = messages.select("tree_id", "message_id")
    above = messages.select("tree_id", "message_id", F.col("parent_id").alias("to"))
    jumps = _without_circles(written(
        above.join(own.select("tree_id", F.col("message_id").alias("to")), ["tree_id", "to"], "left_semi")
        .select("tree_id", "message_id", "to"), "replies"))
    leaves = own.join(jumps.select("tree_id", F.col("to").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    found = written(leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id",
                                  F.lit(0).cast("long").alias("up")), "paths")
    step = 1
    while not jumps.isEmpty():
        further = found.join(jumps, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("to").alias("message_id"), (F.col("up") + step).alias("up"))
        found = written(found.union(further), "paths")
        next_jumps = jumps.select("tree_id", F.col("message_id").alias("to"), F.col("to").alias("far"))
        jumps = written(jumps.join(next_jumps, ["tree_id", "to"]).select(
            "tree_id", "message_id", F.col("far").alias("to")), "replies")
        step *= 2
    return found


def formatted(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Conversations of the ``best`` paths of each tree, or of all paths.

    ``messages`` has ``tree_id`` and ``message_id`` (together unique, not NULL), ``parent_id``, ``role``, ``text``
    and ``score``.  The result has ``tree_id``, ``leaf_id``, ``rank`` (1 for the best mean score, then the smaller
    leaf), ``chat`` and ``loss``, the start (from 0) and length of each assistant text in ``chat``.
    """
    steps = paths(messages).join(messages.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
    branches = steps.groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("mean"))
    order = Window.partitionBy("tree_id").orderBy(F.col("mean").desc_nulls_last(), "leaf_id")
    ranked = branches.select("tree_id", "leaf_id", F.row_number().over(order).alias("rank"))
    chosen = ranked if best is None else ranked.where(F.col("rank") <= best)
    head = F.concat(F.lit(START), _role_line(F.col("role")), F.lit("\n"))
    parts = messages.select("tree_id", "message_id", (F.col("role") == "assistant").alias("learned"),
                            head.alias("head"), escaped(F.col("text")).alias("body"))
    placed = steps.drop("score").join(chosen, ["tree_id", "leaf_id"]).join(parts, ["tree_id", "message_id"])
    so_far = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("up"))
    end = F.sum(F.length("head") + F.length("body") + len(END)).over(so_far)
    span = F.struct((end - F.length("body") - len(END)).alias("start"), F.length("body").cast("long").alias("length"))
    turns = placed.select("tree_id", "leaf_id", "rank", (-F.col("up")).alias("turn"), "learned",
                          F.concat("head", "body", F.lit(END)).alias("piece"), span.alias("span"))
    return turns.groupBy("tree_id", "leaf_id", "rank").agg(
        F.sort_array(F.collect_list(F.struct("turn", "piece", "learned", "span"))).alias("t")).select(
        "tree_id", "leaf_id", "rank", F.array_join("t.piece", "").alias("chat"),
        F.transform(F.filter("t", lambda x: x["learned"]), lambda x: x["span"]).alias("loss"))


def turns_of(chat: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    pieces = F.filter(F.split(chat, r"<\|im_start\|>", -1), lambda piece, i: i > 0)

    def turn(piece):
        line = F.substring_index(piece, "\n", 1)
        size = F.length(piece) - F.length(line) - 1 - len(END)
        role = F.replace(F.replace(line, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(unescaped(role).alias("role"),
                        unescaped(F.substring(piece, F.length(line) + 2, size)).alias("text"))

    return F.transform(pieces, turn)


def loss_text(chat: Column, loss: Column) -> Column:
    """All text under the loss mask, in order, as it was before escaping."""
    return F.array_join(F.transform(loss, lambda s: unescaped(
        F.substring(chat, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain conversations (``conv_id``, ``turn``, ``role``, ``text``) and digest what is read back.

    Rows follow each other by turn; equal turns by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    # a text form of the id, with a mark before it, gives NULL ids a tree as well
    trees = conversations.select(F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("tree_id"),
                                 number.alias("message_id"), (number - 1).alias("parent_id"), "role", "text",
                                 F.lit(0.0).alias("score"))
    chats = formatted(written(trees, "messages"))
    turns = turns_of(F.col("chat"))
    return chats.select("tree_id", "chat", turns.alias("turns"), loss_text(F.col("chat"), F.col("loss")).alias("learned")).select(
        F.expr("cast(nullif(substring(tree_id, 2), '') AS bigint)").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("chat").cast("long").alias("formatted_chars"))
