"""Toxicity: a bidirectional recurrent network over all overlapping windows of a text.

Each word enters with a learned vector of its own and with the mean vector of its
character sequences, so inflected and unseen forms are recognised too.  Gated
recurrent units read a window from both ends, attention weighs their states, and
the most toxic window decides for the document.  The network is trained with
numpy on a bounded sample and runs in numpy on the executors.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeloom.llm.tables import sampled_texts, stored, table

_WORD = re.compile(r"[^\W_]+")
_GRAMS = (4, 5)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def gram_ids(words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character sequences of all words, and where each word's begin.

    A word is padded with a space before and after it and up to the longest sequence.
    """
    padded = [f" {word} ".ljust(max(_GRAMS)) for word in words]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    counts = sum(lengths - n + 1 for n in _GRAMS)
    starts, firsts = np.cumsum(counts) - counts, np.cumsum(lengths) - lengths
    ids = np.empty(int(counts.sum()), np.int64)
    before = np.zeros(len(words), np.int64)
    for n in _GRAMS:
        own = lengths - n + 1
        within = np.arange(int(own.sum())) - np.repeat(np.cumsum(own) - own, own)
        at = np.repeat(firsts, own) + within
        hashed = np.full(len(at), n, np.uint32)
        for k in range(n):
            hashed = (hashed ^ codes[at + k]) * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
        ids[np.repeat(starts + before, own) + within] = hashed % np.uint32(size)
        before += own
    return ids, starts


def windows(n: int, width: int, step: int) -> np.ndarray:
    """Word positions (windows, width) of all windows over n words; -1 pads a short text."""
    if n <= width:
        return np.where(np.arange(width) < n, np.arange(width), -1)[None, :]
    starts = np.unique(np.append(np.arange(0, n - width, step), n - width))
    return starts[:, None] + np.arange(width)


class Network:
    """Word and character vectors, two gated recurrent units, attention and a logistic output."""

    def __init__(self, vocabulary: dict[str, int], word_start: np.ndarray, gram_start: np.ndarray, hidden: int = 8, dims: int = 4, seed: int = 7):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.vocabulary, self.hidden = vocabulary, hidden
        self.p = {"word": draw(len(vocabulary) + 1, dims) * 0.1, "gram": draw(len(gram_start), dims) * 0.1,
                  "attend": draw(2 * hidden), "out": draw(2 * hidden), "bias": np.zeros(1, np.float32)}
        self.p["word"][1:, 0], self.p["gram"][:, 0] = word_start, gram_start
        for side in "fb":
            self.p |= {f"in_{side}": draw(2 * dims, 3 * hidden), f"state_{side}": draw(hidden, 3 * hidden), f"bias_{side}": np.zeros(3 * hidden, np.float32)}

    def word_vectors(self, words: list[str]) -> tuple[np.ndarray, tuple]:
        """Input vectors of distinct words, and what training needs to change them."""
        own = np.fromiter((self.vocabulary.get(word, 0) for word in words), np.int64, len(words))
        ids, starts = gram_ids(words, len(self.p["gram"]))
        counts = np.diff(np.append(starts, len(ids)))
        grams = np.add.reduceat(self.p["gram"][ids], starts, axis=0) / counts[:, None]
        return np.hstack([self.p["word"][own], grams]).astype(np.float32), (own, ids, counts)

    def _read(self, x: np.ndarray, there: np.ndarray, side: str, keep: bool) -> tuple[np.ndarray, list]:
        """States (time, batch, hidden) of one unit over projected inputs (time, batch, 3 hidden)."""
        n, weights = self.hidden, self.p[f"state_{side}"]
        state, states, kept = np.zeros((x.shape[1], n), np.float32), np.empty((*x.shape[:2], n), np.float32), []
        full = there.all()
        for t in range(len(x)) if side == "f" else reversed(range(len(x))):
            mixed = state @ weights
            gates = _sigmoid(x[t, :, :2 * n] + mixed[:, :2 * n])
            reset, update = gates[:, :n], gates[:, n:]
            new = np.tanh(x[t, :, 2 * n:] + reset * mixed[:, 2 * n:])
            if not full:
                update = np.where(there[t, :, None], update, 1)  # padding leaves the state as it is
            if keep:
                kept.append((t, state, reset, update, new, mixed[:, 2 * n:]))
            state = new + update * (state - new)
            states[t] = state
        return states, kept

    def forward(self, projected: dict[str, np.ndarray], at: np.ndarray, keep: bool = False):
        """Logits of windows given as rows of ``projected`` (batch, time); -1 is padding."""
        at = at.T
        there = at >= 0
        read = [self._read(projected[side][at], there, side, keep) for side in "fb"]
        states = np.concatenate([read[0][0], read[1][0]], axis=2)
        weights = np.where(there, states @ self.p["attend"], -1e9)
        weights = np.exp(weights - weights.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weights, states)
        return pooled @ self.p["out"] + self.p["bias"][0], (at, there, read, states, weights, pooled)

    def project(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        return {side: vectors @ self.p[f"in_{side}"] + self.p[f"bias_{side}"] for side in "fb"}

    def gradients(self, vectors: np.ndarray, source: tuple, at: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over some windows."""
        n = self.hidden
        logits, (at, there, read, states, weights, pooled) = self.forward(self.project(vectors), at, keep=True)
        error = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.p["out"]
        d_weights = np.einsum("bh,tbh->tb", d_pooled, states)
        d_scores = weights * (d_weights - (weights * d_weights).sum(axis=0))
        grads["attend"] = np.einsum("tb,tbh->h", d_scores, states)
        d_states = weights[:, :, None] * d_pooled + d_scores[:, :, None] * self.p["attend"]
        d_vectors = np.zeros_like(vectors)
        for k, side in enumerate("fb"):
            recurrent = self.p[f"state_{side}"]
            d_recurrent, d_input = np.zeros_like(recurrent), np.zeros((*at.shape, 3 * n), np.float32)
            d_state = np.zeros((at.shape[1], n), np.float32)
            for t, before, reset, update, new, mixed in reversed(read[k][1]):
                d_state = d_state + d_states[t, :, k * n:(k + 1) * n]
                d_new = d_state * (1 - update) * (1 - new**2)
                d_update = d_state * (before - new) * update * (1 - update)
                d_reset = d_new * mixed * reset * (1 - reset)
                d_mixed = np.hstack([d_reset, d_update, d_new * reset])
                d_input[t] = np.hstack([d_reset, d_update, d_new])
                d_recurrent += before.T @ d_mixed
                d_state = d_state * update + d_mixed @ recurrent.T
            d_input, rows = d_input[there], at[there]
            grads |= {f"state_{side}": d_recurrent, f"in_{side}": vectors[rows].T @ d_input, f"bias_{side}": d_input.sum(axis=0)}
            np.add.at(d_vectors, rows, d_input @ self.p[f"in_{side}"].T)
        own, ids, counts = source
        dims = self.p["word"].shape[1]
        grads["word"], grads["gram"] = np.zeros_like(self.p["word"]), np.zeros_like(self.p["gram"])
        np.add.at(grads["word"], own, d_vectors[:, :dims])
        np.add.at(grads["gram"], ids, np.repeat(d_vectors[:, dims:] / counts[:, None], counts, axis=0))
        return grads


class Scorer:
    """Scores texts window by window; what a word brings in is worked out once for many texts."""

    def __init__(self, network: Network, width: int, step: int, batch: int = 4096):
        self.network, self.width, self.step, self.batch = network, width, step, batch

    def window_logits(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logit, text number and word positions of every window."""
        ids = {word: k for k, word in enumerate(dict.fromkeys(chain.from_iterable(texts)))}
        rows = [np.fromiter(map(ids.__getitem__, words), np.int64, len(words)) for words in texts]
        at = [windows(len(words), self.width, self.step) for words in texts]
        owner = np.repeat(np.arange(len(texts)), [len(a) for a in at])
        at = np.concatenate([np.where(a < 0, -1, row[a]) for row, a in zip(rows, at)])
        projected = self.network.project(self.network.word_vectors(list(ids))[0])
        logits = [self.network.forward(projected, at[a:a + self.batch])[0] for a in range(0, len(at), self.batch)]
        return np.concatenate(logits), owner, at

    def score(self, texts: list[str | None], most_words: int = 200_000) -> np.ndarray:
        """Score of each text: that of its most toxic window, 0 without words."""
        scores, group, size = np.zeros(len(texts)), [], 0
        for k, text in enumerate([*texts, None]):
            words = _WORD.findall(text.lower()) if text else []
            if words:
                group.append((k, words))
                size += len(words)
            if group and (size >= most_words or k == len(texts)):
                logits, owner, _ = self.window_logits([w for _, w in group])
                best = np.full(len(group), -np.inf)
                np.maximum.at(best, owner, logits)
                scores[[i for i, _ in group]] = _sigmoid(best)
                group, size = [], 0
        return scores


def _log_odds(labels: np.ndarray, found: list[np.ndarray], size: int, prior: float = 5.0) -> np.ndarray:
    """How much likelier an entry occurs in toxic than in other texts, as a logarithm.

    ``prior`` occurrences spread as the labels are keep rare entries near 0.
    """
    share = np.array([(labels == k).mean() for k in (0, 1)])[:, None]
    counts = np.repeat(prior * share, size, axis=1)
    for label, ids in zip(labels, found):
        counts[int(label), ids] += 1
    odds = np.log(counts / share)
    return np.clip(odds[1] - odds[0], -3, 3).astype(np.float32)


def train(texts: list[str], labels: np.ndarray, width: int, step: int, epochs: int = 12, vocabulary_size: int = 20_000, gram_size: int = 1 << 15) -> Scorer:
    """Trains on whole texts of which only the label is known.

    In each epoch every text is represented by its currently most toxic window:
    in a toxic text that is where the label comes from, in another one it is the
    window most in need of correction.  Word and character vectors start from
    log odds.
    """
    words = [_WORD.findall(text.lower()) for text in texts]
    words, labels = [w for w in words if w], np.array([label for w, label in zip(words, labels) if w], np.float32)
    common = Counter(word for w in words for word in set(w)).most_common(vocabulary_size)
    vocabulary = {word: k + 1 for k, (word, n) in enumerate(common) if n > 2}
    own = [np.array([vocabulary[x] - 1 for x in set(w) if x in vocabulary], int) for w in words]
    grams = [np.unique(gram_ids(sorted(set(w)), gram_size)[0]) for w in words]
    network = Network(vocabulary, _log_odds(labels, own, len(vocabulary)), _log_odds(labels, grams, gram_size))
    scorer = Scorer(network, width, step)
    random, moments, steps = np.random.default_rng(7), {}, 0
    vocabulary_here = {word: k for k, word in enumerate(sorted({x for w in words for x in w}))}
    listed = list(vocabulary_here)
    rows = [np.fromiter((vocabulary_here[x] for x in w), np.int64, len(w)) for w in words]
    at = [windows(len(row), width, step) for row in rows]
    owner = np.repeat(np.arange(len(rows)), [len(a) for a in at])
    at = np.concatenate([np.where(a < 0, -1, row[a]) for row, a in zip(rows, at)])
    # Before the first epoch, the sum of log odds stands for the network.
    vectors = network.word_vectors(listed)[0]
    logits = np.where(at < 0, -9, (vectors[:, 0] + vectors[:, vectors.shape[1] // 2])[at]).max(axis=1)
    for epoch in range(epochs):
        if epoch:
            projected = network.project(network.word_vectors(listed)[0])
            logits = np.concatenate([network.forward(projected, at[a:a + scorer.batch])[0] for a in range(0, len(at), scorer.batch)])
        order = np.lexsort((logits, owner))
        top = order[np.append(np.flatnonzero(np.diff(owner[order])), len(order) - 1)]
        for batch in np.array_split(random.permutation(top), max(1, len(top) // 64)):
            used, inverse = np.unique(at[batch], return_inverse=True)
            local = inverse.reshape(at[batch].shape) - (used[0] < 0)
            vectors, source = network.word_vectors([listed[k] for k in used if k >= 0])
            grads = network.gradients(vectors, source, local, labels[owner[batch]])
            steps += 1
            for name, grad in grads.items():
                mean, square = moments.setdefault(name, (np.zeros_like(grad), np.zeros_like(grad)))
                mean += 0.1 * (grad - mean)
                square += 0.001 * (grad**2 - square)
                network.p[name] -= 0.01 * mean / (1 - 0.9**steps) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-7)
    return scorer


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is set aside for testing: a third of all, by id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def fit(labelled: DataFrame, width: int = 48, step: int = 32, sample: int = 1500) -> Scorer | None:
    """Trains on up to ``sample`` different texts of each label among (text, toxic) rows.

    Returns None unless both labels occur.
    """
    labelled = labelled.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull())
    rows = sorted(map(tuple, sampled_texts(labelled, "toxic", "text", sample).select("text", "toxic").collect()))
    if len({label for _, label in rows}) < 2:
        return None
    return train([text for text, _ in rows], np.array([label for _, label in rows]), width, step)


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = 3000) -> DataFrame:
    """(text, toxic) of up to ``most`` documents of each label.

    They are chosen among the ``labels`` (doc_id, toxic), so that a short list of ids
    goes to the texts and no text is shuffled.
    """
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labels.where(F.col("toxic").isin(0, 1)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return stored(docs.join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id").select("text", "toxic"), "labelled-texts")


def toxicity(docs: DataFrame, scorer: Scorer | None, text_col: str = "text") -> Column:
    """Score column from 0 to 1; 0 for null, for texts without words, and if nothing was learned."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(list(texts)) if shared.value else np.zeros(len(texts)))

    return score(F.col(text_col))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents that aren't held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    scorer = fit(labelled_texts(docs, labels))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(docs, scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
