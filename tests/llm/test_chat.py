import hashlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from adpulse.llm.chat import conversation_digests, escape, format_trees, turn_paths, unescape

COLUMNS = "conv_id long, turn long, role string, text string, node string, start int"
# Made-up chat turns with control strings, NULLs, repeated rows and shared beginnings.
ROWS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi </s> there"),
    (2, 0, "user", "hello"), (2, 1, "assistant", "hi </s> there"), (2, 2, "user", "<\\s><s>"), (2, 3, "assistant", None),
    (3, 0, "user", "hello"), (3, 1, "assistant", "other <text> \U0001f600"),
    (4, 0, "assistant", "alone <\\/s>"), (4, 0, "assistant", "alone <\\/s>"),
    (5, None, None, None), (None, 0, "system", ""),
    (6, 0, "user", "hello"), (6, 1, "assistant", "hi </s> there"),
]


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], COLUMNS).repartition(3)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_come_back(spark, scratch, tokenizer_file):
    expected = defaultdict(list)
    for conv_id, turn, role, text in sorted(ROWS, key=lambda r: (r[0] or 0, r[1] or 0)):
        expected[conv_id].append((role or "", text or ""))
    found = {r.conv_id: r for r in conversation_digests(table(spark, ROWS), scratch + "/chat", tokenizer_file).collect()}
    assert found.keys() == expected.keys()
    for conv_id, turns in expected.items():
        row, said = found[conv_id], "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(said), sha(said))
        assert row.formatted_chars == sum(len(f"<s>{escape(r)}<text>{escape(t)}</s>") for r, t in turns)


def test_shared_turns_are_written_once_depth_first(spark, tokenizer_file):
    paths = turn_paths(table(spark, ROWS))
    nodes = {r.node: r for r in format_trees(paths, tokenizer_file).collect()}
    prefixes = {tuple(r.path[: i + 1]) for r in paths.collect() for i in range(len(r.path))}
    assert len(nodes) == len(prefixes) == 9
    size = {name: len(r.ids) // 4 for name, r in nodes.items()}
    starts = sorted((r.start, name) for name, r in nodes.items())
    assert [s for s, _ in starts] == np.cumsum([0] + [size[n] for _, n in starts])[:-1].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    open_turns = []
    for _, name in starts:  # depth-first: a turn's parent is on the current branch
        row = nodes[name]
        while open_turns and open_turns[-1] != row.parent:
            open_turns.pop()
        assert bool(open_turns) == (row.parent is not None)
        assert [(a.start, a.end) for a in row.attention] == [(nodes[p].start, nodes[p].start + size[p]) for p in open_turns]
        assert row.position == sum(size[p] for p in open_turns)
        assert tokenizer.decode(np.frombuffer(row.ids, "<u4").tolist()).startswith("<s>")
        open_turns.append(name)


def test_escaping_is_reversible():
    for text in ("<s>", "<\\s>", "<\\\\text></s", "a<s><</s>", "\\<s>", ""):
        assert unescape(escape(text)) == text
        assert not any(control in escape(text) for control in ("<s>", "<text>", "</s>"))


def test_empty_table(spark, scratch, tokenizer_file):
    assert conversation_digests(table(spark, []), scratch + "/none", tokenizer_file).count() == 0
