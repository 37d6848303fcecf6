"""Document fingerprints from content-defined chunks.

A rolling gear hash over the UTF-8 bytes decides where a text is cut, so an
insertion moves the cuts near it and no others. Chunk sizes are normalised: a
cut needs more matching hash bits before the usual size is reached and fewer
after it. The fingerprint is the set of distinct chunk digests with the length of each
chunk; how much of one text lies in another is the share of its length whose
chunks the other has too.
"""

from __future__ import annotations

import base64
from bisect import bisect_left

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcurve.llm.text import with_text_columns

# Bytes in a chunk: no cut before the least, a strict condition up to the usual size, a loose one after it.
LEAST, USUAL, MOST = 8, 32, 128
_STRICT = np.uint16(0xFC00)
_LOOSE = np.uint16(0xF000)
_GEAR = np.random.default_rng(7).integers(0, 1 << 16, 256, dtype=np.uint16)
# One chunk in a packed fingerprint: the low six bytes of its digest, then its length.
_RECORD = np.dtype([("digest", "V6"), ("size", "<u2")])


def cuts(data: bytes) -> list[int]:
    """The end of every chunk of ``data``, the last one at its end; none for no data."""
    h = _GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8):
        # Now every value covers twice as many bytes, older ones shifted further left.
        h[step:] += h[:-step] << np.uint16(step)
    strict = (np.flatnonzero((h & _STRICT) == 0) + 1).tolist()
    loose = (np.flatnonzero((h & _LOOSE) == 0) + 1).tolist()
    ends, at, size = [], 0, len(data)
    while size - at > LEAST:
        end = min(at + MOST, size)
        for found, low, high in ((strict, at + LEAST, at + USUAL), (loose, at + USUAL, end)):
            k = bisect_left(found, low)
            if k < len(found) and found[k] < high:
                end = found[k]
                break
        ends.append(end)
        at = end
    return ends if at == size else [*ends, size]


def fingerprint(data: bytes) -> str:
    """The distinct chunk digests of ``data`` and their lengths, packed; an empty string for no data."""
    chunks, at = set(), 0
    for end in cuts(data):
        chunks.add(xxhash.xxh64_digest(data[at:end])[2:] + (end - at).to_bytes(2, "little"))
        at = end
    return base64.b64encode(b"".join(sorted(chunks))).decode()


def contained(one: str, other: str) -> float:
    """The share of the first fingerprint's length that the second has too; equal ones give 1, an empty one else 0."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(x), _RECORD) for x in (one, other))
    if not len(a):
        return 0.0
    shared = np.isin(a.view("<u8"), b.view("<u8"))
    return float(a["size"][shared].sum(dtype=np.int64) / a["size"].sum(dtype=np.int64))


def containment(one: str | Column, other: str | Column) -> Column:
    """Column with the share (0 to 1) of the first text that the second contains, from their fingerprints."""

    @F.pandas_udf("double")
    def share(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([contained(a, b) for a, b in zip(one, other, strict=True)], dtype=float)

    return share(one, other)


def with_fingerprints(df: DataFrame, text_cols: dict[str, str], keep: list[str]) -> DataFrame:
    """``df``'s ``keep`` columns and a fingerprint for each text column (``text_cols``: text column -> new column).

    Whole texts are read; null counts as empty and has an empty fingerprint.
    A text that occurs again in a batch is cut once.
    """

    def make(*columns: list[bytes]) -> dict[str, list]:
        known = {t: fingerprint(t) for t in {t for texts in columns for t in texts}}
        return {name: [known[t] for t in texts] for name, texts in zip(text_cols.values(), columns, strict=True)}

    added = T.StructType([T.StructField(n, T.StringType()) for n in text_cols.values()])
    return with_text_columns(df, list(text_cols), added, make, keep)
