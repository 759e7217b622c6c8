"""Scoring texts by masked pseudo-likelihood.

A small network predicts every word of a text from the words on both sides of it.
Over all rounds of training every word is masked and predicted once.  Each task trains a
copy of the network on its documents; Spark averages the copies by their number of words,
and the next round starts from the average.  A document's score is the sum of the logarithms
of its words' probabilities.  The network knows the most frequent words; all others share
some ids, and each has its share of its id's probability by its count in the documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import blocks, stored
from ledgerlake.session import ship_package

#: Word ids are CLASSES x MEMBERS; the last RARE ids are shared by all words that are not among the most frequent.
CLASSES, MEMBERS, RARE = 32, 32, 256
WORDS = CLASSES * MEMBERS
#: Places around a word that the network sees.
WINDOW = (-2, -1, 1, 2)
HIDDEN = 16
#: Each round predicts one word in ROUNDS of every text, so that all rounds together predict each word once.
ROUNDS, BATCH, RATE = 2, 512, 0.1
BLOCK = 4_000_000


class Vocabulary(dict):
    """Ids of words.  Words that are not listed share ids by their checksum."""

    def __missing__(self, word: str) -> int:
        return WORDS - RARE + zlib.crc32(word.encode("utf-8", "replace")) % RARE


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every word of all documents and how often it stands there."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches, "text", BLOCK):
            words: Counter[str] = Counter()
            for t in table.column("text"):
                words.update((t.as_py() or "").lower().split())
            yield pa.RecordBatch.from_pydict({"word": pa.array(list(words), pa.string()), "n": pa.array(list(words.values()), pa.int64())})

    counts = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame) -> list[str]:
    """The words that get an id of their own; ties in order of the words."""
    return [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(WORDS - RARE).collect()]


def count_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent words of all documents; ties in order of the words."""
    return most_frequent(word_counts(docs, text))


def shared_counts(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """For each id the number of words that share it, each as often as it stands in the documents; 1 for ids of one word."""
    shared = counts.where(~F.col("word").isin(list(vocabulary))).groupBy((F.crc32("word") % RARE).alias("id")).agg(F.sum("n").alias("n"))
    totals = np.ones(WORDS)
    for row in shared.collect():
        totals[WORDS - RARE + row["id"]] = row["n"]
    return totals


class WindowNetwork:
    """Predicts a word's class, then its place in the class, from embeddings of the words around it."""

    shapes = ((len(WINDOW), WORDS + 1, HIDDEN), (HIDDEN, CLASSES), (CLASSES,), (HIDDEN, MEMBERS), (CLASSES, MEMBERS))

    def __init__(self, weights: np.ndarray | None = None):
        if weights is None:
            weights = np.concatenate([np.random.Generator(np.random.PCG64(3)).normal(0, 0.1, int(np.prod(s))) for s in self.shapes])
        self.weights = weights.astype(np.float32)
        self.parts = self._parts(self.weights)
        self.squares = np.full(len(weights), 1e-4, np.float32)

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([np.prod(s) for s in self.shapes])
        return [p.reshape(s) for p, s in zip(np.split(flat, ends[:-1]), self.shapes, strict=True)]

    def _forward(self, around: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, ...]:
        table, to_class, class_bias, to_member, member_bias = self.parts
        hidden = np.tanh(sum(table[k][around[k]] for k in range(len(WINDOW))))
        group, member = target // MEMBERS, target % MEMBERS
        a = np.exp(hidden @ to_class + class_bias)
        b = np.exp(hidden @ to_member + member_bias[group])
        return hidden, group, member, a / a.sum(axis=1, keepdims=True), b / b.sum(axis=1, keepdims=True)

    def log_probabilities(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each target given the words around it."""
        _, group, member, a, b = self._forward(around, target)
        row = np.arange(len(target))
        return np.log(a[row, group].astype(np.float64) + 1e-30) + np.log(b[row, member].astype(np.float64) + 1e-30)

    def train(self, around: np.ndarray, target: np.ndarray) -> None:
        """One gradient step."""
        hidden, group, member, a, b = self._forward(around, target)
        row = np.arange(len(target))
        a[row, group] -= 1
        b[row, member] -= 1
        back = (a @ self.parts[1].T + b @ self.parts[3].T) * (1 - hidden ** 2)
        in_class = (np.arange(CLASSES)[:, None] == group).astype(np.float32)
        dense = np.concatenate([g.ravel() for g in (hidden.T @ a, a.sum(axis=0), hidden.T @ b, in_class @ b)])
        places = (around + np.arange(len(WINDOW))[:, None] * (WORDS + 1)).ravel()
        order = np.argsort(places, kind="stable")
        places = places[order]
        first = np.flatnonzero(np.diff(places, prepend=-1))
        size = self.parts[0].size  # embeddings come first; only those of the words seen here change
        self._step(slice(size, None), dense / len(target))
        self._step(places[first], np.add.reduceat(back[order % len(target)], first, axis=0) / len(target), size)

    def _step(self, where: slice | np.ndarray, gradient: np.ndarray, size: int | None = None) -> None:
        """Move some weights, or some rows of the embeddings that fill the first ``size`` weights, against the gradient."""
        weights, squares = (x if size is None else x[:size].reshape(-1, HIDDEN) for x in (self.weights, self.squares))
        total = squares[where] + gradient ** 2
        squares[where] = total
        weights[where] -= RATE * gradient / np.sqrt(total)


def windows(texts: pa.ChunkedArray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ids of all texts, the ids around each, and the number of words of each text."""
    split = [(t.as_py() or "").lower().split() for t in texts]
    ids = {w: vocabulary[w] for w in set().union(*split)}
    listed = [[ids[w] for w in x] for x in split]
    sizes = np.array([len(x) for x in listed], np.int64)
    edge, reach = [WORDS], max(WINDOW)
    flat = np.array([i for x in listed for i in (*x, *edge * reach)] + edge * reach, np.int32)
    words = np.flatnonzero(flat != WORDS)
    return flat[words], np.array([flat[words + k] for k in WINDOW]), sizes


def train_network(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> np.ndarray:
    """Weights of the network after all rounds over all documents."""
    rows = docs.select(F.col(text).cast("string").alias("text"))
    weights = WindowNetwork().weights
    for turn in range(ROUNDS):
        def fit(batches: Iterator[pa.RecordBatch], start: np.ndarray = weights, turn: int = turn) -> Iterator[pa.RecordBatch]:
            network, seen = WindowNetwork(start), 0
            for table in blocks(batches, "text", BLOCK):
                target, around, sizes = windows(table.column("text"), vocabulary)
                place = np.arange(len(target)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                chosen = np.random.Generator(np.random.PCG64(turn)).permutation(np.flatnonzero(place % ROUNDS == turn))
                for at in range(0, len(chosen), BATCH):
                    batch = chosen[at:at + BATCH]
                    network.train(around[:, batch], target[batch])
                seen += len(chosen)
            if seen:
                yield pa.RecordBatch.from_pydict({"seen": [seen], "weights": pa.array([network.weights], pa.list_(pa.float32()))})

        copies = rows.mapInArrow(fit, "seen long, weights array<float>").select("seen", F.posexplode("weights"))
        mean = copies.groupBy("pos").agg((F.sum(F.col("col").cast("double") * F.col("seen")) / F.sum("seen")).alias("value"))
        found = mean.toPandas().sort_values("pos")["value"].to_numpy()  # as long as the network, whatever the corpus
        weights = found.astype(np.float32) if len(found) else weights
    return weights


def score_documents(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, doc_id: str = "doc_id", text: str = "text",
                    counts: DataFrame | None = None) -> DataFrame:
    """doc_id, n_words, log_likelihood (sum over words) and mean_log_likelihood of every document.

    ``counts`` are the :func:`word_counts` of the training documents, by default of ``docs``; a word that
    they lack counts as seen once.  Null or blank texts have no words, a sum of 0 and no mean.
    """
    counts = word_counts(docs, text) if counts is None else counts
    shared = np.log(shared_counts(counts, vocabulary))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(weights)
        for table in blocks(batches, "text", BLOCK):
            target, around, sizes = windows(table.column("text"), vocabulary)
            logs = [network.log_probabilities(around[:, at:at + 16_384], target[at:at + 16_384]) for at in range(0, len(target), 16_384)]
            total = np.concatenate([[0.0], np.cumsum(np.concatenate([*logs, np.empty(0)]) - shared[target])])
            ends = np.cumsum(sizes)
            words, numbers, lengths = [], [], []
            for row, t in zip(table.column("row").to_pylist(), table.column("text"), strict=True):
                rare = Counter(w for w in (t.as_py() or "").lower().split() if w not in vocabulary)
                rare = rare or {f" {row}": 0}  # equals no word, and differs by row so that such rows spread over all tasks
                words += rare.keys()
                numbers += rare.values()
                lengths.append(len(rare))
            whole = pa.table([table.column("row"), table.column("doc_id"), pa.array(sizes), pa.array(total[ends] - total[ends - sizes])],
                             ["row", "doc_id", "n_words", "total"]).take(pa.array(np.repeat(np.arange(len(sizes)), lengths)))
            whole = whole.append_column("word", pa.array(words, pa.string())).append_column("times", pa.array(numbers, pa.int64()))
            yield from whole.combine_chunks().to_batches(max_chunksize=100_000)

    kind = rows.schema["doc_id"].dataType.simpleString()
    words = rows.mapInArrow(score, f"row long, doc_id {kind}, n_words long, total double, word string, times long")
    repeated = counts.where("n > 1").select("word", F.ln("n").alias("log_n"))  # the logarithm of 1 adds nothing
    sums = words.join(repeated, "word", "left").groupBy("row", "doc_id", "n_words", "total").agg(
        F.coalesce(F.sum(F.col("times") * F.col("log_n")), F.lit(0.0)).alias("counted"))
    score_sum = F.col("total") + F.col("counted")
    return sums.select("doc_id", "n_words", score_sum.alias("log_likelihood"),
                       F.when(F.col("n_words") > 0, score_sum / F.col("n_words")).alias("mean_log_likelihood"))


def pseudo_likelihood(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on all documents and score each of them; see :func:`score_documents`."""
    ship_package(docs.sparkSession)
    counts = stored(word_counts(docs, text), "word-counts")
    vocabulary = Vocabulary({w: k for k, w in enumerate(most_frequent(counts))})
    return score_documents(docs, vocabulary, train_network(docs, vocabulary, text), doc_id, text, counts)
