"""A text classifier over subword embeddings.

Words and their character n-grams are hashed to learned vectors.  The vectors
of a word are averaged, then those of a document, and a linear softmax gives
its class.  All of it is trained together by stochastic gradient descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from silverline.llm.frames import map_arrow, sample_per_class
from silverline.llm.words import Words, parts, slices, split, subwords


@dataclass(frozen=True)
class Settings:
    sizes: tuple[int, ...] = (3, 4)
    buckets: int = 1 << 18
    dimensions: int = 8
    epochs: int = 6
    rate: float = 0.5
    seed: int = 7


@dataclass
class Scorer:
    """The trained classifier with vectors and softmax multiplied out: one number per bucket."""

    weights: np.ndarray
    bias: float
    settings: Settings

    def __call__(self, words: Words) -> np.ndarray:
        """The probability of class 1 for each text; a text without words gets that of the bias."""
        each = np.concatenate([np.zeros(0), *map(self._of_part, parts(words.vocabulary))])
        total = np.bincount(words.text_of, each[words.codes], len(words.counts))
        return 1 / (1 + np.exp(-(total / np.maximum(words.counts, 1) + self.bias)))

    def _of_part(self, vocabulary: pa.Array) -> np.ndarray:
        """The mean weight of the subwords of each word."""
        owner, bucket = subwords(vocabulary, self.settings.sizes, self.settings.buckets)
        n = len(vocabulary)
        return np.bincount(owner, self.weights[bucket], n) / np.maximum(np.bincount(owner, minlength=n), 1)


def bags(words: Words, settings: Settings) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its buckets and their weights, which sum to 1."""
    owner, bucket = subwords(words.vocabulary, settings.sizes, settings.buckets)
    order = np.argsort(owner, kind="stable")
    bucket = bucket[order]
    per_word = np.bincount(owner, minlength=len(words.vocabulary))
    first = np.concatenate([[0], np.cumsum(per_word)])
    out = []
    for a, b in zip(words.starts[:-1], words.starts[1:], strict=True):
        codes, times = np.unique(words.codes[a:b], return_counts=True)
        n = per_word[codes]
        place = np.repeat(first[codes] - np.cumsum(n) + n, n) + np.arange(n.sum())
        found, at = np.unique(bucket[place], return_inverse=True)
        weight = np.bincount(at, np.repeat(times / (max(b - a, 1) * n), n), len(found))
        out.append((found.astype(np.int32), weight.astype(np.float32)))
    return out


def train(texts: pa.Array, labels: np.ndarray, settings: Settings = Settings()) -> Scorer:
    """Fit the classifier to texts with labels 0 and 1; both classes count alike.

    Steps are scaled by each row's past gradients, so that rare subwords learn
    as fast as common ones.  Without texts every score is 0.5; with one class
    only, scores lean to it.
    """
    random = np.random.default_rng(settings.seed)
    d = settings.dimensions
    vectors = np.zeros((settings.buckets, d), np.float32)  # a subword never met says nothing
    softmax = random.uniform(-1, 1, (d, 2)).astype(np.float32) / d
    bias = np.zeros(2)
    past, past_softmax, past_bias = np.full(settings.buckets, 1e-8, np.float32), 1e-8, 1e-8
    labels = np.asarray(labels)
    importance = len(labels) / np.maximum(2 * np.bincount(labels, minlength=2), 1)
    docs = bags(split(texts, mark_repeats=True), settings) if len(labels) else []
    for epoch in range(settings.epochs):
        rate = settings.rate * (1 - epoch / settings.epochs)
        for i in random.permutation(len(labels)):
            found, weight = docs[i]
            rows = vectors[found]
            hidden = weight @ rows
            z = np.exp((z := hidden @ softmax + bias) - z.max())
            error = (z / z.sum() - np.eye(2)[labels[i]]) * importance[labels[i]]
            back = softmax @ error
            past[found] += (weight**2 * (back @ back)).astype(np.float32)
            past_softmax += np.sum(np.outer(hidden, error) ** 2)
            past_bias += error @ error
            vectors[found] -= (rate * weight / np.sqrt(past[found]))[:, None] * back
            softmax -= rate * np.outer(hidden, error) / np.sqrt(past_softmax)
            bias -= rate * error / np.sqrt(past_bias)
    toward = softmax[:, 1] - softmax[:, 0]
    return Scorer((vectors @ toward).astype(np.float32), float(bias[1] - bias[0]), settings)


def fit(
    labelled: DataFrame, docs: DataFrame, label: str, settings: Settings, per_class: int, longest: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> Scorer:
    """Train on up to ``per_class`` texts of each class, cut after ``longest`` characters."""
    binary = labelled.where(f"`{label}` IN (0, 1)").select(id_col, label)
    sample = sample_per_class(binary, docs, label, per_class, longest, id_col, text_col).orderBy(id_col, text_col).toArrow()
    return train(sample[text_col].combine_chunks(), np.asarray(sample[label], dtype=np.int64), settings)


def score(docs: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and score, the probability of class 1, of every row of ``docs``."""

    def run(batches):
        for rows in slices(batches, text_col):
            scores = scorer(split(rows.column(text_col), mark_repeats=True))
            yield pa.RecordBatch.from_arrays([rows.column(id_col), pa.array(scores, pa.float64())], [id_col, "score"])

    narrow = docs.select(id_col, text_col)
    return map_arrow(narrow, run, f"`{id_col}` {narrow.schema[0].dataType.simpleString()}, score double")
