"""From raw documents to token ids: language, quality, near duplicates, mixing, encoding.

Each stage takes what the one before it kept, written as Parquet in between, and
returns documents with their columns unchanged; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm import language_id, mixing, near_dedup, piece_codec, quality_classifier
from loadcurve.llm.queries import GOOD_SCORE, TARGET_WEIGHTS
from loadcurve.llm.statistics import bounded_sample, with_statistics
from loadcurve.sources.staging import stored
from loadcurve.sources.tables import read_table

# Share of the text in its main language below which a document is rejected.
LEAST_LANGUAGE_SHARE = 0.3
# Share of common shingles, in percent, from which two documents are near duplicates.
NEAR_PERCENT = 80


def _with_plain_names(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with columns named by number, so that no new column can clash, and the name of the text."""
    return docs.toDF(*[f"c{i}" for i in range(len(docs.columns))]), f"c{docs.columns.index('text')}"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus labels name; texts without letters, and jumbles, go."""
    model = language_id.fit_languages(docs, language_id.piece_vocabulary(os.environ["TOKENIZER_DIR"]))
    plain, text = _with_plain_names(docs)
    judged = language_id.with_language(plain, model, plain.columns, text)
    kept = (judged["lang_pred"] != language_id.UNKNOWN) & (judged["score"] >= LEAST_LANGUAGE_SHARE)
    return judged.where(kept).select(*plain.columns).toDF(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules learned from labelled ones accept."""
    sample = bounded_sample(read_table(spark, sf_dir, "labels"), "doc_id", "quality")
    labelled = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(sample), "id")
    model = quality_classifier.fit_rules(with_statistics(labelled, ["id", "label"]))
    plain, text = _with_plain_names(docs)
    return with_statistics(plain, plain.columns, text).where(model.score >= GOOD_SCORE).select(*plain.columns).toDF(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the least id; rows without an id stay."""
    groups = stored(near_dedup.near_duplicates(docs, NEAR_PERCENT), "groups")
    kept = docs.join(groups.where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    if repeated.isEmpty():
        return kept
    # An id that comes several times stays once: the row of the least hash, so that a task run again keeps the same one.
    row = F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns)).alias("row")
    once = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(row).select("row.*")
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the target weights of the languages ask for."""
    rates = mixing.mixing_rates(docs, docs.select("text", F.col("lang").alias("domain")), TARGET_WEIGHTS)
    rates = rates.where("copies != 1").select(F.col("doc_id").alias("id"), "copies")
    joined = docs.join(rates, docs["doc_id"].eqNullSafe(rates["id"]), "left")
    copies = F.explode(F.array_repeat(F.lit(0), F.coalesce(rates["copies"], F.lit(1))))
    return joined.select(*[docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns)], copies.alias("copy")).drop("copy").toDF(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the token ids of every document."""
    vocabulary = piece_codec.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = piece_codec.with_ids(docs, vocabulary, ["doc_id", "lang", "source"])
    return coded.withColumn("n_tokens", piece_codec.id_count("ids"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("mixing", mixed),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
