"""Collocations against a plain count in Python.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ledgerlake.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase string, f int"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_counts(rows, longest=4) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(" ".join(words[k:k + n]) for k in range(len(words) - n + 1))
            counts[lang or "und"][""] += len(words)
    return counts


def brute_collocations(rows, per_lang, least) -> set[tuple]:
    out = set()
    for lang, f in brute_counts(rows).items():
        found = {p: a for p, a in f.items() if " " in p and a >= least}
        kept = []
        for phrase, a in found.items():
            words = phrase.split(" ")
            if any(f" {phrase} " in f" {q} " and q != phrase and 100 * b >= 80 * a for q, b in found.items()):
                continue
            cuts = [(" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))]
            score, _, l, r = min((2000000 * a // (f[x] + f[y]), k, f[x], f[y]) for k, (x, y) in enumerate(cuts))
            kept.append((-score, -a, phrase.encode(), l, r))
        out |= {(lang, k, p.decode(), -a, l, r, f[""], -s) for k, (s, a, p, l, r) in enumerate(sorted(kept)[:per_lang], 1)}
    return out


def odd_docs() -> list[tuple]:
    random.seed(4)
    words = ["New", "york", "city", "the", "of", "é", "日本", "it's", "a-b", "x" * 300, "\x00", "Ünder", "\u3000"]
    weights = [9, 9, 6, 20, 15, 3, 3, 2, 2, 1, 1, 2, 1]
    gaps = [" "] * 20 + ["  ", "\t", ". ", ",", "\n", "\r\n", "! ", "\x0b"]
    text = lambda: "".join(w + random.choice(gaps) for w in random.choices(words, weights, k=random.randrange(0, 120)))
    rows = [(k, text(), random.choice(["en", "de", None, "und"]), "x", 1) for k in range(300)]
    return rows + [(1, None, "en", "", 0), (2, "", None, "", 0), (3, ".", "fr", "", 0), (4, "the of " * 20_000, "en", "", 0)] + rows[:50]


def test_collocations_equal_a_plain_count(spark):
    rows = odd_docs()
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    want = brute_collocations(rows, 40, 30)
    got = phrases.collocations(docs, per_lang=40).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    counts = {(r["lang"], r["phrase"]): r["f"] for r in phrases.count_phrases(docs, longest=3, least=10).collect()}
    assert counts == {(lang, p): n for lang, f in brute_counts(rows, 3).items() for p, n in f.items() if n >= 10 or p == ""}
    assert phrases.collocations(docs.where("false")).count() == 0


def test_phrases_with_equal_fingerprints_stay_apart():
    rows = odd_docs()
    block = phrases.Part([(r[1] or "").encode() for r in rows], [r[2] or "und" for r in rows], 4)
    block.grams = [(keys % np.uint64(7) << np.uint64(60), places) for keys, places in block.grams]  # nearly all collide
    got = phrases._phrases_of(block, np.arange(1 << 10, dtype=np.uint64), 10)
    counts: dict = defaultdict(int)
    for r in got.to_pylist():
        counts[r["lang"], r["phrase"]] += r["f"]
    assert counts == {(lang, p): n for lang, f in brute_counts(rows).items() for p, n in f.items()}


def test_word_fingerprints_do_not_depend_on_the_place(monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 50)
    data = ("same " * 30 + "x" * 200 + " same").encode()
    block = phrases.Part([data, b"same"], ["en", "en"], 1)
    assert len(set(block.grams[0][0].tolist())) == 2
