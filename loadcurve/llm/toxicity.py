"""Toxicity scores from gradient-boosted trees over a few dense features, with isotonic calibration.

A lexicon is drawn from labelled documents: words that stand in toxic ones far more often than in others.
The features are how dense such words are, how many different ones occur,
whether they stand close to a second person, how many are written with digits
or signs for letters or with letters drawn out, and the shares of capitals and punctuation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcurve.llm.text import with_text_columns
from loadcurve.sources.staging import stored

# Words in the lexicon at most, labelled documents that it is drawn from at most, and the least number of them with a word.
LEXICON_WORDS, LEXICON_DOCS, LEAST_DOCS = 200, 20_000, 5
# How many times more often a word must stand in toxic documents.
LIFT = 8.0
# Words between a second person and a lexicon word at most.
NEAR = 5
TREES, DEPTH = 12, 3
# Second persons in the languages of the corpus.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre ti tú tus usted vos".split())
# Digits and signs often written for letters.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")

NAMES = ("density", "hits", "distinct", "near_person", "disguised", "capitals", "exclamations", "punctuation", "log_words")
_EDGES = ".,;:!?\"'()[]<>*«»“”¡¿-"
_DRAWN_OUT = re.compile(r"([^\W\d_])\1{2,}")


def plain_words(text: bytes) -> list[str]:
    """The words of a text in lower case, without the punctuation around them."""
    return [w.strip(_EDGES) for w in text.decode("utf-8", "replace").lower().split()]


def undisguised(word: str) -> str:
    """A word with letters for the signs that stand for them, no other signs, and drawn-out letters once."""
    return _DRAWN_OUT.sub(r"\1", "".join(filter(str.isalpha, word.translate(DISGUISES))))


def toxic_lexicon(training: DataFrame) -> list[str]:
    """Words that stand in documents of label 1 much more often than in others (``text``, ``label``), at most ``LEXICON_WORDS``."""
    added = T.StructType().add("words", T.ArrayType(T.StringType()))
    words = with_text_columns(training, ["text"], added, lambda texts: {"words": [sorted(set(plain_words(t))) for t in texts]}, ["label"])
    counts = words.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    n_toxic, n = training.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("label")).first()
    lift = ((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("other") + 0.5) / (n - n_toxic + 1))
    chosen = counts.where((F.col("toxic") >= LEAST_DOCS) & (lift >= LIFT)).orderBy(F.desc("toxic"), "word").limit(LEXICON_WORDS)
    return sorted(r["word"] for r in chosen.collect())


def features(text: bytes, lexicon: frozenset[str]) -> list[float]:
    """The values named in ``NAMES`` for one text; all 0 for an empty one."""
    words = plain_words(text)
    hits = [i for i, w in enumerate(words) if w in lexicon]
    odd = [w for w in words if not w.isalpha() or _DRAWN_OUT.search(w)]
    disguised = sum(w not in lexicon and undisguised(w) in lexicon for w in odd)
    near = 0
    persons = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON]) if hits else ()
    if len(persons):
        # A person within reach: more of them stand before the end of the reach than before its start.
        near = int((np.searchsorted(persons, np.array(hits) + NEAR, "right") > np.searchsorted(persons, np.array(hits) - NEAR)).sum())
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, size = max(1, len(words)), max(1, len(text))
    return [
        (len(hits) + disguised) / n,
        float(len(hits)),
        float(len({words[i] for i in hits})),
        float(near),
        float(disguised),
        float(counts[65:91].sum() / size),
        float(counts[33] / size),
        float(counts[[44, 46, 58, 59, 63]].sum() / size),
        float(np.log1p(len(words))),
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """Boosted trees over the features, and the steps of the calibration; without trees every score is the only chance."""

    trees: GBTClassificationModel | None
    margins: tuple[float, ...]
    chances: tuple[float, ...]

    def scored(self, table: DataFrame) -> DataFrame:
        """``table``, which has the features, with ``score`` (0 to 1)."""
        if self.trees is None:
            return table.withColumn("score", F.lit(self.chances[0]))
        out = self.trees.transform(table.withColumn("features", array_to_vector(F.array(*NAMES))))
        margin = vector_to_array("rawPrediction")[1]
        return out.withColumn("score", interpolated(margin, self.margins, self.chances)).select(*table.columns, "score")


def interpolated(x: Column, at: tuple[float, ...], values: tuple[float, ...]) -> Column:
    """The piecewise linear function through the given points, level beyond the first and the last."""
    out = F.when(x <= at[0], F.lit(values[0]))
    for x0, x1, y0, y1 in zip(at, at[1:], values, values[1:], strict=False):
        out = out.when(x <= x1, F.lit(y0) + (x - x0) * ((y1 - y0) / (x1 - x0)) if x1 > x0 else F.lit(y1))
    return out.otherwise(F.lit(values[-1]))


def with_features(docs: DataFrame, lexicon: list[str], keep: list[str], text_col: str = "text") -> DataFrame:
    """``docs``'s ``keep`` columns and the features of every whole text (null counts as empty)."""
    words = frozenset(lexicon)
    make = lambda texts: dict(zip(NAMES, map(list, zip(*[features(t, words) for t in texts], strict=True)), strict=True))
    return with_text_columns(docs, [text_col], T.StructType([T.StructField(n, T.DoubleType()) for n in NAMES]), make, keep)


def fit_toxicity(training: DataFrame, seed: int = 1) -> ToxicityModel:
    """Trees and calibration from ``id``, ``label`` (0 or 1, double) and the features.

    Trees are grown on four fifths of the rows and calibrated on the rest, chosen by a hash of the
    id. With labels of one kind only, or none at all, every text gets the share of label 1.
    """
    rows = stored(training.select("id", "label", *NAMES), "toxicity_training").coalesce(4)
    aside = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(5)) == 0
    share, n = rows.where(~aside).agg(F.avg("label"), F.count("label")).first()
    if not n or share in (0, 1):
        return ToxicityModel(None, (), (float(share or 0.0),))
    with_vector = rows.withColumn("features", array_to_vector(F.array(*NAMES)))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=seed).fit(with_vector.where(~aside))
    margins = trees.transform(with_vector.where(aside)).select("label", vector_to_array("rawPrediction")[1].alias("margin"))
    if margins.isEmpty():
        return ToxicityModel(trees, (-1.0, 1.0), (0.0, 1.0))
    steps = IsotonicRegression(featuresCol="margin").fit(margins)
    return ToxicityModel(trees, tuple(map(float, steps.boundaries)), tuple(map(float, steps.predictions)))
