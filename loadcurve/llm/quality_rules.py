"""Quality rules: counts of words, symbols and repetitions, and likeness to trusted texts.

Likeness is a log-likelihood ratio. Hashed byte n-grams of all documents form one
multinomial, those of a trusted target another; a text's score is the mean log
ratio of the two over its n-grams, so length has no part in it. Each document is
judged against a fixed threshold: the same text always gets the same verdict.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcurve.llm.statistics import rows_with_ids
from loadcurve.llm.text import span_hashes, utf8, window_hashes, with_text_columns, word_spans

NGRAM_BYTES = 4
BUCKETS = 1 << 16
# Rows that hold the counts of all buckets.
COUNT_PARTS = 16
# Mean log ratio below which a document is rejected.
THRESHOLD = -0.25
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


def ngram_buckets(text: bytes) -> np.ndarray:
    """The bucket of every byte n-gram of a text; a shorter text is padded with spaces."""
    data = np.frombuffer(text.ljust(NGRAM_BYTES), np.uint8).astype(np.uint32)
    n = len(data) - NGRAM_BYTES + 1
    gram = sum(data[i : i + n] << np.uint32(8 * i) for i in range(NGRAM_BYTES))
    return (gram * np.uint32(0x9E3779B1)) >> np.uint32(16)


def ngram_counts(docs: DataFrame, text_col: str) -> np.ndarray:
    """Counts per bucket over all ``docs``.

    Each partition sums its own counts and sends them on in ``COUNT_PARTS`` rows, which are added up
    part by part. What reaches the driver is the sum, one number for each bucket.
    """

    def rows(parts: Sequence[int], counts: np.ndarray) -> pa.RecordBatch:
        ends = np.arange(len(parts) + 1, dtype=np.int32) * (BUCKETS // COUNT_PARTS)
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.ListArray.from_arrays(ends, counts)], ["part", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                if len(text) > BUCKETS:
                    total += np.bincount(ngram_buckets(text), minlength=BUCKETS)
                else:
                    np.add.at(total, ngram_buckets(text), 1)
        yield rows(range(COUNT_PARTS), total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS // COUNT_PARTS, np.int64)
        for batch in batches:
            part = batch.column(0)[0].as_py()
            total += batch.column(1).flatten().to_numpy().reshape(-1, len(total)).sum(axis=0)
        yield rows([part], total)

    schema = "part int, counts array<long>"
    counts = np.zeros((COUNT_PARTS, BUCKETS // COUNT_PARTS), np.int64)
    for part, found in docs.select(text_col).mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect():
        counts[part] = found
    return counts.ravel()


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log of target (row 1) over corpus probability (row 0) for every bucket, half a count added to each."""
    shares = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    return np.log(shares[1]) - np.log(shares[0])


def base_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in 3-word windows that occur again."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data)
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    lines, repeated = set(), 0
    for line in text.split(b"\n"):
        repeated += line in lines and bool(line.strip(b" \t\r\v\f"))
        lines.add(line)
    covered = 0
    if len(starts) > 3:
        windows = window_hashes(span_hashes(data, starts, ends), 3)
        _, back, times = np.unique(windows, return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[back] > 1)
        covered = len(np.unique(np.concatenate((again, again + 1, again + 2))))
    return len(starts), int((points[ends] - points[starts]).sum()), int(np.isin(data, SYMBOLS).sum()), repeated, covered


def judged(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Counts, ``ratio`` and verdict for every row of ``docs``.

    ``trusted`` holds ids (``id_col``) of documents known to be good, which all
    together form the target. Returns ``id_col``,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 50 words, or more than half of them
    in repeated 3-word windows), ``ratio`` and ``kept``. Null and empty texts have no words
    and fail. Without trusted documents the ratio is 0 and only the counts decide.
    """
    good = rows_with_ids(docs.select(id_col, text_col), trusted, id_col)
    counts = np.stack([ngram_counts(docs, text_col), ngram_counts(good, text_col)])
    ratios = log_ratios(counts) if counts[1].any() else np.zeros(BUCKETS)

    def make(texts: list[bytes]) -> dict[str, list]:
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        out = dict(zip(names, map(list, zip(*map(base_counts, texts), strict=True)), strict=True))
        return out | {"ratio": [float(ratios[ngram_buckets(t)].mean()) for t in texts]}

    added = T.StructType([T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])
    out = with_text_columns(docs, [text_col], added.add("ratio", "double"), make, [id_col])
    out = out.withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= threshold))
