"""Language identification with hyperdimensional profiles.

Every character has a random vector of +1 and -1.  A trigram's vector is the
product of its characters' vectors, each rotated by its place; a text's vector is
the sum over its trigrams, and a language's prototype the sum over its texts.  A
document gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import blocks
from ledgerlake.session import ship_package

DIMENSIONS = 1024
#: Documents' unit vectors are summed as integers of this scale, so that the order of summing does not matter.
SCALE = 10_000
BLOCK = 4_000_000
#: A trigram is shared if at least one in so many texts of a block has it.
SHARED = 16
UNKNOWN = "und"


class Profiles:
    """Vectors of texts; what it keeps is bounded by the characters in use, and it is the same in every process."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.characters: dict[int, np.ndarray] = {}

    def _character(self, code: int) -> np.ndarray:
        if code not in self.characters:
            bits = np.random.Generator(np.random.PCG64(code)).integers(0, 2, self.dimensions, dtype=np.int8)
            self.characters[code] = 2 * bits - 1
        return self.characters[code]

    def vectors(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Unit vectors of the texts and whether each has a letter; without one the vector is zero."""
        joined = [np.frombuffer(f" {t.lower()} ".encode("utf-32-le", "replace"), np.uint32) if t else np.empty(0, np.uint32)
                  for t in texts]
        whole = np.concatenate([*joined, np.array([32], np.uint32)])
        places = np.zeros(0x110000, np.int32)  # of every code point: its place in the alphabet, 0 if it is no letter
        places[whole] = 1
        codes = np.flatnonzero(places)
        letter = np.array([chr(c).isalpha() for c in codes])
        alphabet = np.concatenate([[32], codes[letter]])
        places[codes] = np.where(letter, np.cumsum(letter), 0)
        place = places[whole]
        letters = np.array([self._character(int(c)) for c in alphabet])
        rotated = [np.roll(letters, k, axis=1) for k in (2, 1, 0)]
        ends = np.cumsum([len(x) for x in joined])
        grams = []
        for end, x in zip(ends, joined, strict=True):
            p = place[end - len(x):end].astype(np.int64)
            p = p[np.concatenate([[True], (p[1:] > 0) | (p[:-1] > 0)])] if len(p) else p  # one space between words
            grams.append(np.unique((p[:-2] * len(alphabet) + p[1:-1]) * len(alphabet) + p[2:], return_counts=True)
                         if p.any() else (np.empty(0, np.int64), np.empty(0, np.int64)))
        distinct, uses = np.unique(np.concatenate([g for g, _ in grams] + [np.empty(0, np.int64)]), return_counts=True)
        n = len(alphabet)
        out = np.zeros((len(texts), self.dimensions), np.float32)

        def parts(of: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            """Trigrams and their vectors, so many at a time that the table stays small."""
            for at in range(0, len(of), size):
                part = of[at:at + size]
                yield part, (rotated[0][part // (n * n)] * rotated[1][part // n % n] * rotated[2][part % n]).astype(np.float32)
        # trigrams that many texts share are added by one product of matrices, the others text by text
        shared = uses * SHARED >= len(texts)
        for part, table in parts(distinct[shared], 512):
            counts = np.zeros((len(texts), len(part)), np.float32)
            for row, (gram, count) in enumerate(grams):
                low, high = np.searchsorted(gram, (part[0], part[-1] + 1))
                at = np.searchsorted(part, gram[low:high])
                same = part[at] == gram[low:high]
                counts[row, at[same]] = count[low:high][same]
            out += counts @ table
        rare = distinct[~shared]
        if len(rare):
            grams_left = [(g[k], c[k]) for g, c in grams for k in [~shared[np.searchsorted(distinct, g)]]]
            for part, table in parts(rare, 32_768):
                for row, (gram, count) in enumerate(grams_left):
                    low, high = np.searchsorted(gram, (part[0], part[-1] + 1))
                    if high > low:
                        out[row] += count[low:high].astype(np.float32) @ table[np.searchsorted(part, gram[low:high])]
        norm = np.linalg.norm(out, axis=1, keepdims=True)
        return out / np.where(norm > 0, norm, 1), np.array([len(g) > 0 for g, _ in grams], dtype=bool)


def train_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[int]]:
    """Prototype of each language from every row with a text and a language.

    Each task sums its documents' unit vectors by language; Spark adds the sums by
    language and dimension.  What reaches the driver is one vector per language.
    """
    ship_package(docs.sparkSession)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles, total = Profiles(), {}
        for table in blocks(batches, "text", BLOCK):
            vectors, known = profiles.vectors(table.column("text").to_pylist())
            langs = np.array(table.column("lang").to_pylist(), dtype=object)
            for name in set(langs[known]):
                part = np.rint(vectors[(langs == name) & known] * SCALE).astype(np.int64).sum(axis=0)
                total[name] = total.get(name, 0) + part
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(total), pa.string()),
                                          "total": pa.array([v.tolist() for v in total.values()], pa.list_(pa.int64()))})

    rows = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    parts = rows.mapInArrow(sums, "lang string, total array<bigint>").select("lang", F.posexplode("total"))
    whole = parts.groupBy("lang", "pos").agg(F.sum("col").alias("value")).groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("vector"))
    return {r["lang"]: [v["value"] for v in r["vector"]] for r in whole.collect()}


def identify_language(docs: DataFrame, prototypes: dict[str, list[int]], text: str = "text",
                      lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its cosine (0 to 1) added.

    Only the text is read for the prediction.  Null texts and texts without a letter get
    ``und`` and 0, as do all where no prototype is given; ties go to the first language by name.
    """
    ship_package(docs.sparkSession)
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], dtype=np.float32).reshape(len(names), DIMENSIONS)
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles = Profiles()
        for table in blocks(batches, text, BLOCK):
            vectors, known = profiles.vectors(table.column(text).to_pylist())
            cosines = vectors @ matrix.T if names else np.zeros((len(vectors), 1))
            best, known = cosines.argmax(axis=1), known & bool(names)
            langs = [names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            scores = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0).astype(np.float64)
            table = table.append_column(lang_col, pa.array(langs, pa.string())).append_column(score_col, pa.array(scores))
            yield from table.combine_chunks().to_batches()

    schema = docs.withColumns({lang_col: F.lit(""), score_col: F.lit(0.0)}).schema
    return docs.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))
