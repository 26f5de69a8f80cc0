"""Turn trees of replies into training conversations.

Iterative self-joins find every path from a root message to a leaf, doubling the distance
covered in each round. The best-scored paths of each tree are formatted as conversations,
with a mask over the text that a model should learn to write.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwright.session import cut_lineage

TURN_START, TURN_END = "<|turn|>", "<|end|>"
# Control strings of this and other chat templates; inside a text a backslash after the first sign disarms them.
CONTROL = r"(/?s>|/?INST\]|\|)"
ARM = re.compile(r"([<\[])(\\*)" + CONTROL)
DISARMED = re.compile(r"([<\[])\\(\\*)" + CONTROL)
LEARNT_ROLE = "assistant"


def escape(text: str) -> str:
    return ARM.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return DISARMED.sub(r"\1\2\3", text)


def one_line(role: str) -> str:
    """An escaped role with its line breaks, and the backslashes before them, written out."""
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def from_one_line(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One conversation as text, and the (start, length) of every stretch to learn, in code points."""
    parts, mask, size = [], [], 0
    for role, text in turns:
        head, body = f"{TURN_START}{one_line(escape(role))}\n", escape(text)
        if role == LEARNT_ROLE:
            mask.append((size + len(head), len(body)))
        parts += [head, body, TURN_END]
        size += len(head) + len(body) + len(TURN_END)
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation; the inverse of `format_turns`."""
    turns = []
    for turn in formatted.split(TURN_START)[1:]:
        head, _, body = turn.partition("\n")
        turns.append((unescape(from_one_line(head)), unescape(body.removesuffix(TURN_END))))
    return turns


TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
FORMATTED = pa.struct(
    [("formatted", pa.string()), ("loss_mask", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))]
)


def format_column(turns: Column) -> Column:
    """struct(formatted, loss_mask) of an array of struct(role, text) without nulls."""

    def run(conversations: pa.Array) -> pa.Array:
        rows = []
        for turns in conversations.to_pylist():
            text, mask = format_turns([(t["role"], t["text"]) for t in turns])
            rows.append({"formatted": text, "loss_mask": [{"start": s, "length": n} for s, n in mask]})
        return pa.array(rows, FORMATTED)

    return F.arrow_udf(run, "struct<formatted: string, loss_mask: array<struct<start: bigint, length: bigint>>>")(turns)


def read_column(formatted: Column) -> Column:
    """The turns read back from formatted conversations, as an array of struct(role, text)."""

    def run(conversations: pa.Array) -> pa.Array:
        return pa.array([[{"role": r, "text": t} for r, t in read_turns(x)] for x in conversations.to_pylist()], TURNS)

    return F.arrow_udf(run, "array<struct<role: string, text: string>>")(formatted)


def learnt_column(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""

    def run(conversations: pa.Array, masks: pa.Array) -> pa.Array:
        pairs = zip(conversations.to_pylist(), masks.to_pylist())
        return pa.array(
            ["".join(unescape(x[m["start"] : m["start"] + m["length"]]) for m in mask) for x, mask in pairs], pa.string()
        )

    return F.arrow_udf(run, "string")(formatted, loss_mask)


def chain_turns(turns: DataFrame, tree_col: str, order: list[str]) -> DataFrame:
    """Plain transcripts as trees without branches: each turn replies to the one before it.

    Adds message_id and parent_id. Turns that tie in `order` follow each other by role and text.
    """
    place = F.row_number().over(Window.partitionBy(tree_col).orderBy(*order, "role", "text")).cast("bigint")
    return turns.withColumn("message_id", place).withColumn("parent_id", F.when(place > 1, place - 1))


def reply_paths(messages: DataFrame) -> DataFrame:
    """(leaf, node, distance) for every message on the way from each leaf to its root.

    `messages` has `node` and `parent`, both struct(tree, message), parent null at a root. A
    parent that does not exist makes its reply a root. Messages on a cycle have no root;
    they and their replies are on no path.
    """
    nodes = messages.select("node")
    known = messages.join(nodes.select(F.col("node").alias("parent")), "parent", "left_semi")
    jumps = [cut_lineage(known.select("node", F.col("parent").alias("above")))]
    total = nodes.count()
    while True:  # jumps[k] leads 2 ** k messages up, where there are so many
        longer = jumps[-1].join(jumps[-1].toDF("above", "top"), "above").select("node", F.col("top").alias("above"))
        longer = cut_lineage(longer)
        if longer.isEmpty():
            endless = None
            break
        jumps.append(longer)
        if 1 << len(jumps) > 2 * total:
            endless = longer.select("node")
            break
    paths = nodes.join(known.select(F.col("parent").alias("node")), "node", "left_anti")
    if endless is not None:
        paths = paths.join(endless, "node", "left_anti")
        jumps = jumps[:-1]
    paths = paths.select(F.col("node").alias("leaf"), "node", F.lit(0).cast("bigint").alias("distance"))
    for k, jump in enumerate(jumps):
        further = paths.join(jump, "node").select("leaf", F.col("above").alias("node"), F.col("distance") + (1 << k))
        paths = cut_lineage(paths.union(further))
    return paths


def format_reply_trees(
    messages: DataFrame, tree_col: str = "tree_id", score_col: str | None = None, branches: int = 1
) -> DataFrame:
    """Format the best branches of every reply tree, one row per branch.

    `messages` has the tree column, message_id, parent_id, role and text. Returns
    (<tree_col>, leaf_id, branch_rank, branch_score, n_turns, formatted, loss_mask). A branch
    scores the mean of its messages' scores, null counting as 0; equal branches rank by leaf
    id. Null roles and texts count as empty. Of messages that repeat an id within a tree
    the smallest row counts. Trees without messages give no row.
    """
    score = F.coalesce(F.col(score_col), F.lit(0.0)).cast("double") if score_col else F.lit(0.0)
    key = F.struct(F.col(tree_col).alias("tree"), F.col("message_id").alias("message"))
    above = F.struct(F.col(tree_col).alias("tree"), F.col("parent_id").alias("message"))
    rows = messages.select(
        key.alias("node"),
        F.when(F.col("parent_id").isNotNull(), above).alias("parent"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        score.alias("score"),
    )
    rows = rows.groupBy("node").agg(F.min(F.struct("parent", "role", "text", "score")).alias("row")).select("node", "row.*")
    rows = cut_lineage(rows)
    steps = reply_paths(rows)
    ranked = Window.partitionBy("leaf.tree").orderBy(F.desc("branch_score"), "leaf.message")
    scored = steps.join(rows.select("node", "score"), "node").groupBy("leaf").agg(F.avg("score").alias("branch_score"))
    best = scored.withColumn("branch_rank", F.row_number().over(ranked)).where(F.col("branch_rank") <= branches)
    turn = F.struct((-F.col("distance")).alias("place"), "role", "text")
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    # only the messages of chosen branches are joined with their texts
    chosen = steps.join(best, "leaf").join(rows.select("node", "role", "text"), "node")
    chosen = chosen.groupBy("leaf", "branch_rank", "branch_score").agg(turns.alias("turns"))
    written = chosen.withColumn("conversation", format_column(F.col("turns")))
    return written.select(
        F.col("leaf.tree").alias(tree_col),
        F.col("leaf.message").alias("leaf_id"),
        "branch_rank",
        "branch_score",
        F.size("turns").cast("bigint").alias("n_turns"),
        "conversation.formatted",
        "conversation.loss_mask",
    )
