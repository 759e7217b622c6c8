"""License scan: exact phrases, and short notices found with a bounded number of edits.

A notice with at most k edits that is cut into k + 1 pieces keeps one of them
unchanged.  Exact search for the pieces therefore finds every place where the
notice can stand, and fuzzy matching has to look at those places alone.  The words that tell
licenses apart must stand in a match as they do in the notice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import blocks
from ledgerlake.session import ship_package

#: Phrases of consecutive words that name a license.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
#: Short notices in words of lower case, with their labels.
NOTICES = (
    ("released under the mit license", "mit"),
    ("released under the apache license", "apache"),
    ("released under the bsd license", "bsd"),
    ("released under the isc license", "isc"),
    ("released under the gpl license", "gpl"),
    ("released under the lgpl license", "lgpl"),
    ("released under the agpl license", "agpl"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("licensed under the gnu general public license", "gpl"),
    ("this program is free software you can redistribute it and or modify it", "gpl"),
    ("redistribution and use in source and binary forms with or without modification", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("licensed under cc by 4 0", "cc-by"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by nd 4 0", "cc-by-nd"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under cc by nc sa 4 0", "cc-by-nc-sa"),
    ("licensed under cc by nc nd 4 0", "cc-by-nc-nd"),
    ("licensed under a creative commons attribution", "cc-by"),
    ("licensed under a creative commons attribution sharealike", "cc-by-sa"),
    ("licensed under a creative commons attribution noderivatives", "cc-by-nd"),
    ("licensed under a creative commons attribution noncommercial", "cc-by-nc"),
    ("licensed under a creative commons attribution noncommercial sharealike", "cc-by-nc-sa"),
    ("licensed under a creative commons attribution noncommercial noderivatives", "cc-by-nc-nd"),
)
#: Words that tell licenses apart.  The short ones stand unedited; a longer one may have one edit.
SHORT_NAMES = frozenset("mit bsd isc gpl lgpl agpl gnu cc by nc sa nd".split())
LONG_NAMES = frozenset("apache mozilla attribution noncommercial sharealike noderivatives".split())
#: Words that change a license when they follow its notice.
ADDED = regex.compile("(?:non ?commercial|share ?alike|no ?deriv)")
#: One edit is allowed for so many characters of a notice.
CHARS_PER_EDIT = 10
BLOCK = 8_000_000
RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
          "spans array<struct<label:string,first_word:long,n_words:long,edits:int>>")

_SEPARATORS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def places(text: str, part: str) -> Iterator[int]:
    """Every place where a part stands, overlaps included."""
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def words_before(text: str, ascending: Iterable[int]) -> Iterator[int]:
    """Number of spaces before each of the places."""
    seen = last = 0
    for at in ascending:
        seen, last = seen + text.count(" ", last, at), at
        yield seen


class NoticeFinder:
    """Finds one notice with at most ``edits`` insertions, deletions and substitutions."""

    def __init__(self, notice: str, label: str, chars_per_edit: int = CHARS_PER_EDIT):
        self.label, self.notice = label, f" {notice} "
        self.edits = len(notice) // chars_per_edit
        cuts = [len(self.notice) * k // (self.edits + 1) for k in range(self.edits + 2)]
        self.seeds = [(a, self.notice[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(f"(?e)(?:{regex.escape(self.notice)}){{e<={self.edits}}}")
        words = notice.split()
        self.short_names = [w for w in words if w in SHORT_NAMES]
        self.long_names = [regex.compile(f"(?:{w}){{e<=1}}") for w in words if w in LONG_NAMES]
        self.may_be_changed = "attribution" in words

    def names_license(self, text: str, start: int, end: int) -> bool:
        """Whether a match has the notice's own license and not a neighbouring one."""
        start, end = text.rfind(" ", 0, start + 1) + 1, text.find(" ", end - 1)
        match = text[start:end]
        return ([w for w in match.split() if w in SHORT_NAMES] == self.short_names and all(n.search(match) for n in self.long_names)
                and not (self.may_be_changed and ADDED.match(text, end + 1)))

    def windows(self, text: str) -> list[list[int]]:
        """Parts of the text that hold every match, in order and without overlap."""
        reach, found = len(self.notice) + self.edits, []
        for offset, seed in self.seeds:
            found += [(max(0, at - offset - self.edits), at - offset + reach) for at in places(text, seed)]
        merged: list[list[int]] = []
        for low, high in sorted(found):
            if merged and low <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], high)
            else:
                merged.append([low, high])
        return merged

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """Start, end and number of edits of each match in a text of words with one space around each."""
        out = []
        for low, high in self.windows(text):
            at = low
            while match := self.pattern.search(text, at, min(high, len(text))):
                if self.names_license(text, match.start(), match.end()):
                    out.append((match.start(), match.end(), sum(match.fuzzy_counts)))
                    at = max(match.end() - 1, at + 1)
                else:
                    at = match.start() + 1
        return out


def scan_text(text: str | None, phrases: Sequence[tuple[str, str]], finders: Sequence[NoticeFinder]) -> tuple:
    """One row of :data:`RESULT`."""
    words = (text or "").encode("utf-8", "replace").translate(_SEPARATORS).split()
    plain = f" {b' '.join(words).decode('utf-8', 'replace')} "
    starts, base = [], set()
    for phrase, label in phrases:
        found = list(words_before(plain, places(plain, f" {phrase} ")))
        starts += found
        base |= {label} if found else set()
    spans, score = [], float(bool(base))
    for finder in finders:
        matches = finder.find(plain)
        for before, (low, high, edits) in zip(words_before(plain, [m[0] for m in matches]), matches, strict=True):
            spans.append({"label": finder.label, "first_word": before - (plain[low] != " "),
                          "n_words": len(plain[low:high].split()), "edits": edits})
            score = max(score, 1 - edits / len(finder.notice))
    labels = base | {s["label"] for s in spans}
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score, spans)


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES,
                  chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """License labels and places of every document, one row each.

    Words are runs of digits, letters a-z (A-Z lower-cased) and characters beyond ASCII.
    ``n_base``, ``first_word`` and ``last_word`` tell of the exact phrases; ``spans`` has the notices
    found with edits; ``score`` is 1 for an exact phrase, else the share of the best notice that is
    unchanged.  Null or empty text has no words, no labels and score 0.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NoticeFinder(n, label, chars_per_edit) for n, label in notices]
        for table in blocks(batches, "text", BLOCK):
            rows = [scan_text(t.as_py(), phrases, finders) for t in table.column("text")]
            columns = [pa.array(list(c), kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield from pa.table([table.column("doc_id"), *columns], ["doc_id", *names]).combine_chunks().to_batches()

    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int32())])
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {RESULT}")
