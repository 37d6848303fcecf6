"""Corpus jobs over a folder of tables: ``(spark, folder) -> DataFrame``.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``embeddings`` has ``vec_id`` and ``embedding``; ``labels`` marks some documents
with ``quality`` and ``toxic`` (0 or 1); ``pages`` has ``page_id`` and ``url``. The jobs
that predict languages, toxicity and quality never learn from a third of all documents,
chosen by a hash of their id.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm import language_id, mixing, near_dedup, piece_codec, quality_classifier, quality_rules, sharding, top_k, toxicity, url_filter
from loadcurve.llm.statistics import bounded_sample, held_out, with_statistics
from loadcurve.sources.staging import stored
from loadcurve.sources.tables import read_table

SHARDS = 40
# Steps of a vector component's unit, every how many ids a vector is a query, and its results.
COMPONENT_STEPS, QUERY_EVERY, NEAREST = 256, 50, 5
ROW_BYTES = 16
# Half of all tokens in English, the rest shared by the other languages.
TARGET_WEIGHTS = {"de": 0.2, "en": 0.45, "es": 0.15, "fr": 0.2}
TOXIC_SCORE, GOOD_SCORE = 0.7, 0.5
SITE_RULES = [
    url_filter.SiteRule("allow", "com"),
    url_filter.SiteRule("block", "example.com", "/en/"),
    url_filter.SiteRule("allow", "www.example.com", "/en/"),
    url_filter.SiteRule("block", "net", "/es/"),
    url_filter.SiteRule("block", "net", "/fr/"),
]


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stays."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, likeness to documents labelled as good, and verdict for every document."""
    trusted = read_table(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    return quality_rules.judged(read_table(spark, folder, "documents"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, site rule and verdict for every page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.with_verdicts(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document after a uniform shuffle, with its size and checksum there."""
    placed = sharding.shuffled_into_shards(read_table(spark, folder, "documents").select("doc_id", "text"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out("doc_id"))
    model = language_id.fit_languages(docs.where(~F.col("held_out")), language_id.piece_vocabulary(os.environ["TOKENIZER_DIR"]))
    return language_id.with_language(docs, model, ["doc_id", "held_out"])


def mixing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is to be used so that the languages meet their target weights."""
    docs = read_table(spark, folder, "documents")
    return mixing.mixing_rates(docs, docs.select("text", F.col("lang").alias("domain")), TARGET_WEIGHTS)


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's subword ids and of the text that they decode to."""
    vocabulary = piece_codec.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = piece_codec.with_ids(read_table(spark, folder, "documents"), vocabulary, ["doc_id"], decode=True)
    return coded.select(
        "doc_id",
        piece_codec.id_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    sample = stored(bounded_sample(labels.where(~held_out("doc_id")), "doc_id", "toxic", toxicity.LEXICON_DOCS), "toxic_labels")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(sample), "id")
    table = stored(toxicity.with_features(docs, toxicity.toxic_lexicon(texts), ["doc_id"]), "toxicity_features")
    model = toxicity.fit_toxicity(table.withColumnRenamed("doc_id", "id").join(F.broadcast(sample), "id"))
    return model.scored(table).select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    table = stored(with_statistics(read_table(spark, folder, "documents"), ["doc_id"]), "statistics")
    sample = bounded_sample(read_table(spark, folder, "labels").where(~held_out("doc_id")), "doc_id", "quality")
    model = quality_classifier.fit_rules(table.withColumnRenamed("doc_id", "id").join(F.broadcast(sample), "id"))
    scored = table.withColumn("score", model.score)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors with the largest inner products, in whole steps, for every fiftieth id."""

    def steps(x: Column) -> Column:
        finite = ~F.isnan(x) & (F.abs(x) != float("inf"))
        return F.when(finite, F.floor(COMPONENT_STEPS * x))

    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.transform(F.col("embedding").cast("array<double>"), steps).alias("vector"))
    found = top_k.top_k(vectors, F.col("vec_id") % QUERY_EVERY == 0, NEAREST)
    return found.select("query_id", "rank", "vec_id", "score")
