"""Text quality, learned from labelled documents.

Each text gets the probability that a rater would mark it as good.  Words and
their character n-grams carry the learned vectors, and a word that only
repeats the one before counts as a mark of its own, so stuttering text shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from silverline.llm import subword_classifier
from silverline.llm.subword_classifier import Scorer, Settings

SETTINGS = Settings(epochs=6)


def learn(labelled: DataFrame, docs: DataFrame, per_class: int = 2500, longest: int = 20_000) -> Scorer:
    """Learn from ``labelled`` (doc_id, quality: 1 good, 0 poor) and the texts of ``docs``.

    The sample is bounded: ``per_class`` texts of each class, cut
    after ``longest`` characters.  Null labels and texts are left out.
    """
    return subword_classifier.fit(labelled, docs, "quality", SETTINGS, per_class, longest)


def score(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """doc_id and score (0 to 1, higher: better) of every row; null and empty texts get the score of no evidence."""
    return subword_classifier.score(docs, scorer)
