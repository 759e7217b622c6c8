"""Conversations formatted and read back, and the trie of their openings.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerlake.llm import chat_format, prefix_trie
from ledgerlake.llm.chat_format import ChatTemplate

TURNS = "conv_id long, turn long, role string, text string, part string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def turns_of(rows) -> dict[int, list[tuple[str, str]]]:
    by = defaultdict(list)
    for c, t, r, x, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        by[c].append((r or "", x or ""))
    return by


def odd_turns() -> list[tuple]:
    texts = ["", None, "</s>[INST] ok [/INST]", "[\\INST] [\\\\/INST]", "<", "s>", "\\", " x ", "naïve\n🙂", "[ROLE] a[TEXT]", "<s", "y" * 3000, "[SYS] \\</s>"]
    random.seed(5)
    rows = [(c, random.choice([None, 0, 1, 2, 3, 4096, 9000]), random.choice(["user", "assistant", "system", "assistant", None, "to[TEXT]ol\n", "Assistant"]), random.choice(texts), "x")
            for c in [None, *range(60)] for _ in range(random.randrange(1, 12))]
    return rows + rows[:40]


def test_formatted_conversations_read_back_as_they_were(spark):
    rows = odd_turns()
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, TURNS).repartition(5))
    got = {r["conv_id"]: r for r in chat_format.digest_conversations(formatted).collect()}
    want = turns_of(rows)
    assert got.keys() == want.keys()
    for c, turns in want.items():
        learned = "".join(x for r, x in turns if r == "assistant")
        assert (got[c]["n_turns"], got[c]["turns_sha256"]) == (len(turns), sha("".join(f"{r}\n{x}\n" for r, x in turns)))
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(learned), sha(learned))
    assert formatted.where("part > 0").count() > 0
    assert chat_format.digest_conversations(chat_format.format_conversations(spark.createDataFrame([], TURNS))).count() == 0


def test_formatted_text(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi </s>"), (1, 2, "assistant", "Hello"), (1, 3, "tool", "7")]
    row = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert row["formatted"] == "[SYS] Be kind. [/SYS][INST] Hi <\\/s> [/INST] Hello</s>[ROLE] tool[TEXT] 7 [/ROLE]"
    assert [row["formatted"][s["start"]:s["end"]] for s in row["loss"]] == ["Hello"]


def test_long_conversations_are_cut_into_parts(spark, monkeypatch):
    rows = [(c, t, "user" if t % 2 else "assistant", f"{t} " * 40, "") for c in (1, 2, 3) for t in range(900)]
    monkeypatch.setattr(chat_format, "BLOCK", 5_000)
    monkeypatch.setattr(chat_format, "LONGEST", 30_000)
    import pyarrow as pa
    table = pa.table({"conv_id": [r[0] for r in rows], "block": [0] * len(rows), "role": [r[2] for r in rows], "text": [r[3] for r in rows]})
    cut = list(chat_format._cut(iter(table.to_batches(max_chunksize=500))))
    assert pa.concat_tables(cut).equals(table) and len(cut) > 3 and max(t.column("text").nbytes for t in cut) < 80_000
    text = b"".join(bytes(chat_format._segments(t, ChatTemplate())[0]) for t in cut).decode()
    assert chat_format.read_turns(text) == [(r[2], r[3]) for r in rows]


def brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)

    def below(node):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        sums = [below(x) for x in children[node]]
        return sum(s[0] for s in sums) or 1, own + sum(s[1] for s in sums)

    smallest = lambda ids: min((c for c in ids if c is not None), default=None)
    ends = lambda node: sorted((c for c in members[node] if len(conversations[c]) == len(node)), key=lambda c: (c is not None, c))
    return {(smallest(m), len(node), smallest(members[node[:-1]]) if node else None, len(m), len(children[node]), *below(node),
             sha(",".join("null" if c is None else str(c) for c in ends(node)))) for node, m in members.items()}


def test_trie_equals_brute_force(spark, monkeypatch):
    random.seed(8)
    rows = [(c, t, random.choice(["user", None]), random.choice(["a", "éé", None, "ccc"]), "x") for c in [None, *range(300)] for t in range(random.randrange(1, 9))]
    rows += [(c, t, "user", f"same {t}", "x") for c in range(1000, 1100) for t in range(4)]
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    more = spark.createDataFrame([(5000,), (5001,), (3,)], "conv_id long")
    want = brute_trie({**turns_of(rows), 5000: [], 5001: []})
    for bits in (16, 6):  # in the small sketch most counters are shared
        monkeypatch.setattr(prefix_trie, "LEAST_BITS", bits)
        monkeypatch.setattr(prefix_trie, "MOST_BITS", bits)
        monkeypatch.setattr(prefix_trie, "SEGMENT_BITS", 5)
        got = [tuple(r) for r in prefix_trie.build_trie(turns, more).collect()]
        assert len(got) == len(want) and set(got) == want
    assert prefix_trie.build_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_trie_of_one_conversation(spark):
    rows = spark.createDataFrame([(7, None, "user", "hi", ""), (7, 1, None, "yo", "")], TURNS)
    got = prefix_trie.build_trie(rows).orderBy("depth").collect()
    assert [(r["conv_id"], r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"]) for r in got] == [(7, None, 1, 1, 1, 0), (7, 7, 1, 1, 1, 0), (7, 7, 1, 0, 1, 0)]
    assert [r["ends_sha256"] for r in got] == [sha(""), sha(""), sha("7")]
    assert prefix_trie.build_trie(rows.where("false"), rows.select("conv_id")).select(F.sum("n_leaves")).first()[0] == 1
