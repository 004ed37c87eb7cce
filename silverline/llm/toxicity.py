"""Toxicity of texts, learned from labelled documents.

Insults share character n-grams with their misspellings, so a spelling that no
labelled text holds still scores high.  A few such words decide a long text:
the vectors of rare subwords learn as fast as those of common ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from silverline.llm import subword_classifier
from silverline.llm.subword_classifier import Scorer, Settings

SETTINGS = Settings(epochs=12)


def learn(labelled: DataFrame, docs: DataFrame, per_class: int = 2500, longest: int = 20_000) -> Scorer:
    """Learn from ``labelled`` (doc_id, toxic: 1 toxic, 0 not) and the texts of ``docs``.

    The sample is bounded: ``per_class`` texts of each class, cut
    after ``longest`` characters.  Null labels and texts are left out.
    """
    return subword_classifier.fit(labelled, docs, "toxic", SETTINGS, per_class, longest)


def score(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """doc_id and score (0 to 1, higher: more toxic) of every row; null and empty texts get the score of no evidence."""
    return subword_classifier.score(docs, scorer)
