"""Turning reply trees into training conversations.

Messages name the message that they answer.  Iterative self-joins walk from
every leaf to its root: in round k each path gains the ancestors 2^k to
2^(k+1) - 1 levels up, so a thread of n messages takes log2(n) rounds.
Branches are ranked by the mean score of their messages, and each chosen path
is written as one conversation.

The template marks turns with control strings.  Where a text holds one itself,
a backslash goes behind its first character, and one more wherever there
already are some, so every text can be read back as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.operators.staging import stage

# The control strings are <s> </s> [INST] [/INST] <| and |>.
_CONTROL = r"<{0}(?=/?s>|\|)|\[{0}(?=/?INST\])|\|{0}(?=>)"
_TO_ESCAPE = re.compile(_CONTROL.format(r"\\*"))
_ESCAPED = re.compile(_CONTROL.format(r"\\+"))
_TURN = re.compile(
    r"<s>\[INST\] (?P<user>.*?) \[/INST\]| (?P<assistant>.*?)</s>|<\|(?P<role>.*?)\|>(?P<other>.*?)<\|end\|>", re.DOTALL
)


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][:-1], text)


def write_chat(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans to learn from: the texts of
    the assistant."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        text = escape(text)
        before, after = {"user": ("<s>[INST] ", " [/INST]"), "assistant": (" ", "</s>")}.get(
            role, (f"<|{escape(role)}|>", "<|end|>")
        )
        if role == "assistant":
            spans.append((at + len(before), at + len(before) + len(text)))
        parts += [before, text, after]
        at += len(before) + len(text) + len(after)
    return "".join(parts), spans


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as they were written."""
    turns = []
    for m in _TURN.finditer(formatted):
        kind = m.lastgroup
        turns.append((unescape(m["role"]) if kind == "other" else kind, unescape(m[kind])))
    return turns


def reply_tree(conversations: DataFrame) -> DataFrame:
    """Messages of a table of (conv_id, turn, role, text): each turn answers
    the one before it.  Turns with equal numbers follow by role and text; a
    null turn comes first."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message"))
    return numbered.select(
        F.col("conv_id").alias("tree"),
        "message",
        F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def thread_paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, message, height) for each message on the way from each leaf
    to its root; height counts from the leaf.  A missing parent makes a root.
    Messages that answer each other in a circle belong to no path."""
    nodes = messages.select("tree", "message", "parent")
    parents = nodes.select("tree", F.col("parent").alias("message")).distinct()
    known = nodes.select("tree", F.col("message").alias("parent"))
    sizes = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("tree_size"))
    jumps = stage(
        nodes.join(known, ["tree", "parent"]).join(sizes, "tree").select("tree", "message", F.col("parent").alias("up"), "tree_size"),
        "reply-jumps",
    )
    paths = nodes.join(parents, ["tree", "message"], "left_anti").select(
        "tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("height")
    )
    step = 1
    while not jumps.isEmpty():
        further = paths.join(jumps, ["tree", "message"]).select(
            "tree", "leaf", F.col("up").alias("message"), (F.col("height") + step).alias("height")
        )
        paths = stage(paths.unionByName(further), "reply-paths")
        next_jumps = jumps.select("tree", F.col("message").alias("up"), F.col("up").alias("top"))
        step *= 2
        # No path is longer than its tree, so a circle ends here too.
        jumps = stage(
            jumps.where(F.col("tree_size") > step)
            .join(next_jumps, ["tree", "up"])
            .select("tree", "message", F.col("top").alias("up"), "tree_size"),
            "reply-jumps",
        )
    return paths


def format_threads(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best paths of every tree as conversations.

    ``messages`` has tree, message (unique in its tree), parent, role, text
    and score.  Returns tree, leaf, branch (its rank: best mean score, then
    the longer path, then the smaller leaf), ``formatted`` and ``loss_spans``,
    the places to learn from.  Null roles and texts count as empty, null
    scores as 0.  Messages with a null tree are one tree.  An empty table gives
    no rows.
    """
    # Inside a struct a null tree equals another in joins.
    messages = stage(messages.select(F.struct("tree").alias("tree"), "message", "parent", "role", "text", "score"), "reply-messages")
    steps = thread_paths(messages).join(messages.drop("parent"), ["tree", "message"])
    turn = F.struct((-F.col("height")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    threads = steps.groupBy("tree", "leaf").agg(
        F.avg(F.coalesce("score", F.lit(0.0))).alias("score"),
        F.count(F.lit(1)).alias("length"),
        F.array_sort(F.collect_list(turn)).alias("turns"),
    )
    best = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("length"), "leaf")
    chosen = threads.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for turns in batch.column("turns"):
                text, learn = write_chat([(t["role"], t["text"]) for t in turns.as_py()])
                texts.append(text)
                spans.append([{"start": a, "end": b} for a, b in learn])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(texts, pa.string()), pa.array(spans, span_type)],
                ["tree", "leaf", "branch", "formatted", "loss_spans"],
            )

    id_type = messages.schema["tree"].dataType["tree"].dataType.simpleString()
    leaf_type = messages.schema["message"].dataType.simpleString()
    return chosen.select("tree.tree", "leaf", "branch", "turns").mapInArrow(
        written,
        f"tree {id_type}, leaf {leaf_type}, branch int, formatted string, loss_spans array<struct<start: long, end: long>>",
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations gets back: turns and the
    text under the loss mask, as counts and checksums."""
    import hashlib

    id_type = conversations.schema["conv_id"].dataType.simpleString()

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tree, text, spans in zip(*(batch.column(c).to_pylist() for c in ("tree", "formatted", "loss_spans"))):
                turns = read_chat(text)
                learnt = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((tree, len(turns), digest(said), len(learnt), digest(learnt), len(text)))
            types = [batch.schema.field("tree").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return format_threads(reply_tree(conversations)).mapInArrow(
        read_back,
        f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
