"""Dense statistics of whole texts, and labelled rows to learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcurve.llm.text import span_hashes, window_hashes, with_text_columns, word_spans

# Labelled rows that a model is fitted on at most.
TRAINING_ROWS = 50_000
# Bits of the filter on ids: 8 MB at most, however many ids there are. Each of its bitmaps has as many as Spark's functions take.
FILTER_BITS, BITMAP_BITS = 1 << 26, 1 << 15

NAMES = (
    "log_words",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "exclamations",
    "punctuation",
    "words_a_line",
    "distinct_words",
    "repeated_words",
    "repeated_lines",
    "capital_words",
)
_SYMBOLS = np.frombuffer(b"#*$%&|<>@^~=+_{}[]\\", np.uint8)
_PUNCTUATION = np.frombuffer(b".,;:'\"()-", np.uint8)


def text_statistics(text: bytes) -> list[float]:
    """The values named in ``NAMES``, shares of the text's bytes or words between 0 and 1 mostly; 0 for an empty text."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data)
    n = len(starts)
    if not n:
        return [0.0] * len(NAMES)
    found = np.bincount(data, minlength=256)
    letters = max(1, int((ends - starts).sum()))
    hashes = span_hashes(data, starts, ends)
    windows = window_hashes(hashes, 3)
    lines = text.split(b"\n")
    capital = (data >= 65) & (data <= 90)
    second = np.minimum(starts + 1, ends - 1)
    return [
        float(np.log1p(n)),
        letters / n,
        float(found[65:91].sum() / letters),
        float(found[48:58].sum() / letters),
        float(found[_SYMBOLS].sum() / letters),
        float(found[33] / letters),
        float(found[_PUNCTUATION].sum() / letters),
        n / len(lines),
        len(np.unique(hashes)) / n,
        1 - len(np.unique(windows)) / len(windows),
        1 - len(set(lines)) / len(lines),
        float((capital[starts] & capital[second]).sum() / n),
    ]


def with_statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """``docs``'s ``keep`` columns and a double column for each of ``NAMES``, over whole texts (null counts as empty)."""

    def make(texts: list[bytes]) -> dict[str, list]:
        return dict(zip(NAMES, map(list, zip(*map(text_statistics, texts), strict=True)), strict=True))

    return with_text_columns(docs, [text_col], T.StructType([T.StructField(n, T.DoubleType()) for n in NAMES]), make, keep)


def held_out(id_col: str | Column) -> Column:
    """Whether a document is kept from training: crc32 of its id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def least_hashes(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """Up to ``most`` of ``rows``, whose ids are unique: those whose id has the least hashes.

    A bound on the hash leaves little more than ``most`` rows to be sorted, however many there are.
    """
    hashed = F.xxhash64(id_col)
    # Ten standard deviations more than needed, so that the bound never cuts into the sample.
    share = (most + 10 * most**0.5 + 100) / max(1, rows.count())
    if share < 1:
        rows = rows.where(hashed < F.lit(int((share - 0.5) * 2**64)))
    return rows.orderBy(hashed, id_col).limit(most)


def rows_with_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``rows`` whose ``id_col`` is among those of ``ids``, for wide rows and any number of ids.

    A filter of bounded size, one bit for each hashed id, first drops nearly all other rows where they are. So
    only the rows asked for and a few more are shuffled, to be compared with the ids themselves.
    """
    ids = ids.select(id_col).dropna()
    # Equal ids have equal hashes only as values of one type.
    kind = rows.select(id_col).union(ids).schema[0].dataType
    place = F.pmod(F.xxhash64(F.col(id_col).cast(kind)), F.lit(FILTER_BITS))
    bitmap, bit = F.floor(place / BITMAP_BITS), (place % BITMAP_BITS).cast("int")
    # Ids move to their bitmap, so that none is merged from parts of every partition.
    marks = ids.select(bitmap.alias("_bitmap"), bit.alias("_bit")).repartition("_bitmap")
    bitmaps = marks.groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    near = rows.join(F.broadcast(bitmaps), (bitmap == F.col("_bitmap")) & (F.getbit(byte, bit % 8) == 1), "left_semi")
    # The ids themselves are never sent whole to every executor.
    return near.join(ids.hint("shuffle_hash"), id_col, "left_semi")


def bounded_sample(labels: DataFrame, id_col: str, label_col: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """``id``, ``label`` (0 or 1, double) of up to ``rows`` labelled documents, those with the least hashes.

    Null ids and labels are left out; a document labelled twice counts once, with the higher label.
    """
    given = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("label IN (0, 1)").dropna()
    return least_hashes(given.groupBy("id").agg(F.max("label").alias("label")), "id", rows)
