"""Toxicity scores: boosted trees over dense text features, calibrated by isotonic steps.

A bounded sample of labelled documents teaches three things: a lexicon of words that mark
toxic texts, boosted trees over the features below, and a monotone map from the trees'
margin to the share of toxic documents.  All documents are then scored by their text alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.rows import Remembered, whole_text

#: Characters written for letters to disguise a word.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
DISGUISED = re.compile(r"[^\W\d_][013457@$!*.]+[^\W\d_]")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
INNER = re.compile(r"[\W\d_]+")
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u du dich dir dein deine ihr euch tu toi te ton ta vous votre "
    "tú ti tuyo usted ustedes vosotros".split()
)
#: Words between a lexicon word and a second-person word that still count as near.
NEAR = 5
#: Labelled documents that the lexicon, the trees and the calibration learn from, at most.
TRAINING_ROWS = 12_000
#: Entries of the lexicon, at most.
LEXICON_ENTRIES = 400
#: Letters of the stems that the lexicon may hold beside whole words.
STEM_LETTERS = (4, 5, 6, 7)
#: Logarithm of how much likelier a lexicon entry is in a toxic text, at least.
LEAST_ODDS = 3.0


def plain_word(word: str) -> str:
    """A token in lower case, without marks around it and with disguised letters restored."""
    core = EDGES.sub("", word).lower()
    return core if core.isalpha() else INNER.sub("", core.translate(DISGUISES))


def entries_of(word: str) -> list[str]:
    """What a lexicon may hold of a plain word: the word and, marked by a star, its stems."""
    return [word, *(word[:n] + "*" for n in STEM_LETTERS if len(word) > n)]


#: Lexicon entries and how much likelier each is in toxic texts (a logarithm), as items.
Lexicon = tuple[tuple[str, float], ...]


class TextFeatures:
    """Dense features of a text under one lexicon."""

    def __init__(self, lexicon: Lexicon):
        odds = dict(lexicon)
        self._odds = Remembered(
            lambda word: max((odds[e] for e in entries_of(plain_word(word)) if e in odds), default=0.0)
        )

    def measure(self, text: str) -> list[float]:
        """Lexicon hits, the strongest hit and density; hits near a second-person word; rates of
        capitalised words, exclamation and question marks, other marks and disguised words."""
        words = text.split()
        if not words:
            return [0.0] * 8
        odds = [self._odds[word] for word in words]
        hits = [i for i, value in enumerate(odds) if value]
        near = sum(
            any(plain_word(w) in SECOND_PERSON for w in words[max(0, i - NEAR):i + NEAR + 1])
            for i in hits
        )
        total = len(words)
        return [
            float(len(hits)),
            max(odds),
            len(hits) / total,
            near / total,
            sum(map(str.isupper, words)) / total,
            (text.count("!") + text.count("?")) / total,
            sum(map(text.count, "#*$%&|<>")) / total,
            len(DISGUISED.findall(text)) / total,
        ]


@lru_cache(maxsize=2)
def _features(lexicon: Lexicon) -> TextFeatures:
    return TextFeatures(lexicon)


def text_features(lexicon: Lexicon):
    """A column function from a text to its features."""

    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = _features(lexicon).measure
        for texts in batches:
            # One text at a time becomes a Python value, so a batch takes little room.
            yield pa.array([measure(text.as_py()) for text in texts], pa.list_(pa.float64()))

    return features


@dataclass(frozen=True)
class ToxicityModel:
    """What the labelled sample taught; without both labels there are no trees."""

    lexicon: Lexicon
    trees: object | None = None
    calibration: object | None = None

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Each row as the struct ``row`` beside its ``score`` between 0 and 1.

        Nesting the row keeps its columns apart from those of the model.  Missing and empty
        texts are scored like any other; without trees every score is 0.
        """
        rows = documents.select(F.struct("*").alias("row"), whole_text(text_column).alias("text"))
        if self.trees is None:
            return rows.select("row", F.lit(0.0).alias("score"))
        scored = self.calibration.transform(_margins(self.trees, rows, self.lexicon))
        return scored.select("row", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def _margins(trees, rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``rows`` with the margin of the trees for their column ``text``."""
    features = array_to_vector(text_features(lexicon)("text"))
    return trees.transform(rows.withColumn("features", features)).withColumn(
        "margin", vector_to_array("rawPrediction")[1]
    ).drop("text", "features", "rawPrediction", "probability", "prediction")


def in_held_out_fold(id_column: str):
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % 5 == 0


def learn_lexicon(sample: DataFrame, size: int = LEXICON_ENTRIES) -> Lexicon:
    """Words and stems far more frequent in toxic than in other texts of ``(text, label)``.

    Each distinct text counts once for each entry it holds.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain = Remembered(lambda word: entries_of(plain_word(word)))
        for batch in batches:
            counts = {0.0: Counter(), 1.0: Counter()}
            for text, label in zip(batch["text"], batch["label"], strict=True):
                counts[label].update({e for word in set(text.split()) for e in plain[word]})
            for label, found in counts.items():
                if found:
                    yield pd.DataFrame({"entry": list(found), "texts": list(found.values()), "label": label})

    texts = sample.dropDuplicates(["text"])
    in_class = {row["label"]: row["count"] for row in texts.groupBy("label").count().collect()}
    toxic, other = in_class.get(1.0, 0), in_class.get(0.0, 0)
    counts = texts.mapInPandas(count, "entry string, texts long, label double").groupBy("entry").agg(
        F.sum(F.col("texts") * F.col("label")).alias("toxic"),
        F.sum(F.col("texts") * (1 - F.col("label"))).alias("other"),
    )
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    typical = (
        counts.where((F.col("toxic") >= max(4, 0.01 * toxic)) & (F.length("entry") > 2))
        .withColumn("odds", odds).where(F.col("odds") >= LEAST_ODDS)
        .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "entry").limit(size)
    )
    return tuple((row["entry"], row["odds"]) for row in typical.select("entry", "odds").collect())


def train_toxicity(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
    text_column: str = "text", label_column: str = "toxic", max_rows: int = TRAINING_ROWS,
) -> ToxicityModel:
    """Fit the scorer on at most ``max_rows`` labelled documents outside the held-out fold.

    The sample is the labelled ids with the smallest hashes.  Of several labels of one id
    the highest counts; missing labels are ignored.
    """
    known = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~in_held_out_fold("id"))
        .groupBy("id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(max_rows)
    )
    texts = documents.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    # The sample's ids are bounded by max_rows, so they may travel to every task.
    sample = texts.join(F.broadcast(known), "id").checkpoint()
    if sample.select("label").distinct().count() < 2:
        return ToxicityModel(())
    # Trees that saw the lexicon's own texts would trust it too much.
    for_lexicon = F.pmod(F.xxhash64("id", F.lit("lexicon")), F.lit(3)) > 0
    lexicon = learn_lexicon(sample.where(for_lexicon))
    rest = sample.where(~for_lexicon)
    if rest.select("label").distinct().count() < 2:
        rest = sample
    features = array_to_vector(text_features(lexicon)("text"))
    trees = GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=10, maxDepth=3, stepSize=0.3, seed=7,
    ).fit(rest.select("label", features.alias("features")).coalesce(4))
    calibration = IsotonicRegression(
        featuresCol="margin", labelCol="label", predictionCol="score",
    ).fit(_margins(trees, rest, lexicon))
    return ToxicityModel(lexicon, trees, calibration)


def toxicity_scores(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Per document: ``doc_id, held_out, score, predicted`` (1 from a score of one half)."""
    model = train_toxicity(documents, labels, id_column, text_column)
    return model.score(documents, text_column).select(
        F.col(f"row.{id_column}").alias("doc_id"),
        in_held_out_fold(f"row.{id_column}").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
