"""Formatting conversations as prefix trees of turns.

Conversations that begin with the same turns share them. Each different turn
is written once, in depth-first order, as one long run of tokens. Its tokens
carry position ids that continue those of the turns before it, and may attend
only to their own turn and to the intervals that hold its ancestors.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.session import cut_lineage

# A turn is <s>role<text>text</s>.
TURN, TEXT, END = "<s>", "<text>", "</s>"
_CONTROL = re.compile(r"<(\\*)(s>|text>|/s>)")
_ESCAPED = re.compile(r"<\\(\\*)(s>|text>|/s>)")


def escape(text: str) -> str:
    """text without control strings: each gets a backslash after its first character.

    Control strings that already hold backslashes there get one more, so that
    unescape() restores every text.
    """
    return _CONTROL.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1\2", text)


@functools.lru_cache(maxsize=2)
def _tokenizer(tokenizer_file: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return tokenizer


def turn_paths(conversations: DataFrame) -> DataFrame:
    """conv_id, turns and path of each conversation (conv_id, turn, role, text).

    turns holds its (role, text) pairs by turn, where equal turn numbers are
    ordered by role and text. path names, for each turn, the whole conversation up to
    it. NULL roles and texts count as empty. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def extend(path, t):
        before = F.coalesce(F.try_element_at(path, F.lit(-1)), F.lit(""))
        return F.concat(path, F.array(F.md5(F.concat(before, F.length(t["role"]).cast("string"), F.lit(" "), t["role"], t["text"]))))

    path = F.aggregate("turns", F.array().cast("array<string>"), extend)
    return gathered.select("conv_id", F.transform("turns", lambda t: t.dropFields("turn")).alias("turns"), path.alias("path"))


def format_trees(paths: DataFrame, tokenizer_file: str) -> DataFrame:
    """The shared turns of all conversations, with their tokens, in depth-first order.

    paths comes from turn_paths(). A row of the result is one turn:

    - node, parent: the turn, and the one before it (NULL for a first turn)
    - start: where its tokens begin in the run of all tokens
    - position: the position id of its first token; the others follow
    - ids: its tokens, as little-endian unsigned 32-bit integers
    - loss_start, loss_end: the tokens within ids that are trained on, those
      of an assistant's text; 0, 0 for other roles
    - attention: the intervals [start, end) of the turns before it, first one
      first; neighbouring intervals are not joined

    A first turn that very many conversations share is no burden on one task:
    the run of tokens is cut anywhere into partitions.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            rows = []
            for role, text in zip(batch["role"], batch["text"]):
                parts = [TURN + escape(role) + TEXT, escape(text), END]
                head, body, end = (e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False))
                loss = (len(head), len(head) + len(body)) if role == "assistant" else (0, 0)
                rows.append((np.array(head + body + end, dtype="<u4").tobytes(), *loss))
            columns = pd.DataFrame(rows, columns=["ids", "loss_start", "loss_end"], index=batch.index)
            yield pd.concat([batch[["path", "node"]], columns], axis=1)

    # A node's rows are all alike, so any of them will do.
    turns = paths.select("path", F.posexplode("turns").alias("depth", "turn")).select(
        F.expr("slice(path, 1, depth + 1)").alias("path"), F.expr("path[depth]").alias("node"), "turn.role", "turn.text"
    )
    nodes = turns.groupBy("node").agg(*[F.first(c).alias(c) for c in ("path", "role", "text")])
    encoded = nodes.mapInPandas(encode, "path array<string>, node string, ids binary, loss_start int, loss_end int")
    # Ordering by path is depth-first: a path comes before those that continue it.
    ordered = cut_lineage(
        encoded.repartitionByRange("path")
        .sortWithinPartitions("path")
        .select("*", (F.octet_length("ids") / 4).cast("long").alias("n"), F.spark_partition_id().alias("part"),
                F.monotonically_increasing_id().alias("row"))
    )
    # One row per partition.
    parts = ordered.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = ordered.join(F.broadcast(first), "part").withColumn(
        "start", F.col("first") + F.coalesce(F.sum("n").over(within), F.lit(0))
    )
    ancestors = (
        placed.select("node", F.posexplode(F.expr("slice(path, 1, size(path) - 1)")).alias("depth", "ancestor"))
        .join(placed.select(F.col("node").alias("ancestor"), "start", (F.col("start") + F.col("n")).alias("end")), "ancestor")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("depth", "start", "end"))).alias("spans"))
    )
    attention = F.coalesce(F.transform("spans", lambda s: s.dropFields("depth")), F.array())
    position = F.aggregate(attention, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return placed.join(ancestors, "node", "left").select(
        "node", F.expr("try_element_at(path, -2)").alias("parent"), "start", position.alias("position"), "ids",
        "loss_start", "loss_end", attention.alias("attention"),
    )


def read_conversations(nodes: DataFrame, paths: DataFrame, tokenizer_file: str) -> DataFrame:
    """conv_id, turns, trained and formatted of each conversation, read from its tokens.

    nodes is the result of format_trees(). turns holds the (role, text) pairs,
    trained the text under the loss mask, and formatted the text with control
    strings.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch["conv_id"], batch["turns"]):
                found, trained, formatted = [], [], []
                for turn in turns:
                    ids = np.frombuffer(turn["ids"], dtype="<u4").tolist()
                    text = tokenizer.decode(ids, skip_special_tokens=False)
                    role, _, said = text.removeprefix(TURN).removesuffix(END).partition(TEXT)
                    found.append({"role": unescape(role), "text": unescape(said)})
                    loss = ids[turn["loss_start"] : turn["loss_end"]]
                    trained.append(unescape(tokenizer.decode(loss, skip_special_tokens=False)))
                    formatted.append(text)
                rows.append((conv_id, found, "".join(trained), "".join(formatted)))
            yield pd.DataFrame(rows, columns=["conv_id", "turns", "trained", "formatted"]).astype({"conv_id": "Int64"})

    turns = paths.select("conv_id", F.posexplode("path").alias("depth", "node")).join(nodes, "node")
    turn = F.struct("depth", "ids", "loss_start", "loss_end")
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).mapInPandas(
        decode, "conv_id long, turns array<struct<role: string, text: string>>, trained string, formatted string"
    )


def conversation_digests(conversations: DataFrame, folder: str, tokenizer_file: str) -> DataFrame:
    """Format conversations into folder, read them back, and describe what was read.

    Per conversation: its number of turns; a hash of their roles and texts;
    length and hash of the text trained on; and the length of the formatted
    text. An empty table gives an empty result.
    """
    paths = cut_lineage(turn_paths(conversations))
    format_trees(paths, tokenizer_file).write.parquet(folder)
    nodes = conversations.sparkSession.read.parquet(folder)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_conversations(nodes, paths, tokenizer_file).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
