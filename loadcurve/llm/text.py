"""Words, shingles and Arrow batches, shared by the corpus operators.

Texts are handled as UTF-8 bytes with NumPy: one document at a time, so memory
follows the longest document and not the batch. A word is a run of bytes
other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Text handled at once: long enough to meet words again, short enough for 8-byte arrays over it.
STEP_BYTES = 1 << 20

# An odd multiplier and its inverse modulo 2**64, for prefix sums of word hashes.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# A second hash, modulo a prime: words can be made up whose first hashes are equal whatever the multiplier is.
PRIME = (1 << 31) - 1
PRIME_BASE = 1_220_703_125
PRIME_INVERSE = pow(PRIME_BASE, -1, PRIME)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i in 0..n, kept between calls for texts of usual size."""
    table = _powers.get(base)
    if table is None or len(table) <= n:
        size = 1 << max(12, int(n + 1).bit_length())
        table = np.full(size, base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= 4 * STEP_BYTES:
            _powers[base] = table
    return table[: n + 1]


def _prime_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo ``PRIME`` for i in 0..n, kept like those of ``_power_table``."""
    table = _powers.get(-base)
    if table is None or len(table) <= n:
        table = np.ones(1, np.uint64)
        while len(table) <= max(n, 4096):
            table = np.concatenate((table, table * np.uint64(pow(base, len(table), PRIME)) % np.uint64(PRIME)))
        if len(table) <= 4 * STEP_BYTES:
            _powers[-base] = table
    return table[: n + 1]


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all others."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word of ``data`` (UTF-8 bytes as uint8)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACES[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, wherever the span stands in the text."""
    letters, sums = data.astype(np.uint64) + np.uint64(1), np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters * _power_table(BASE, len(data))[: len(data)], out=sums[1:])
    first = (sums[ends] - sums[starts]) * _power_table(INVERSE, len(data))[starts]
    prime = np.uint64(PRIME)
    letters *= _prime_table(PRIME_BASE, len(data))[: len(data)]
    letters %= prime
    np.cumsum(letters, out=sums[1:])
    second = (sums[ends] - sums[starts]) % prime * _prime_table(PRIME_INVERSE, len(data))[starts] % prime
    return mixed(mixed(first) + second)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; one of the whole sequence when it is shorter; none without words."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words[k : k + n]
    return mixed(total)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of a text, A-Z lower-cased."""
    data = LOWER[np.frombuffer(text, np.uint8)]
    return np.unique(window_hashes(span_hashes(data, *word_spans(data)), size))


def distinct_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the distinct spans, where each stands first, and for every span which one it is."""
    return np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null reads as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def with_text_columns(
    df: DataFrame,
    text_cols: list[str],
    added: T.StructType,
    make: Callable[..., dict[str, list]],
    keep: list[str],
) -> DataFrame:
    """``df``'s ``keep`` columns and those that ``make`` returns for each batch of texts.

    ``make`` gets one list of UTF-8 bytes per text column and returns a list
    for each field of ``added``. A kept column gives way to a new one of its name. Runs as one Arrow-batched map: no shuffle, and
    a lost task is simply run again.
    """
    keep = [c for c in keep if c.lower() not in [f.name.lower() for f in added]]
    names = [f"k{i}" for i in range(len(keep))]
    schema = T.StructType([T.StructField(n, df.schema[c].dataType) for n, c in zip(names, keep, strict=True)] + added.fields)
    arrow = [(f.name, _arrow_type(f.dataType)) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # In steps of about a megabyte of text, so that what is made of a batch stays small.
            sizes = sum(pc.fill_null(pc.binary_length(batch.column(len(names) + i)), 0).to_numpy() for i in range(len(text_cols)))
            steps = np.flatnonzero(np.diff(np.cumsum(sizes) // STEP_BYTES, prepend=-1))
            for at, end in zip(steps, [*steps[1:], batch.num_rows], strict=True):
                part = batch.slice(at, end - at)
                out = make(*[utf8(part.column(len(names) + i)) for i in range(len(text_cols))])
                arrays = [part.column(i) for i in range(len(names))] + [pa.array(out[n], t) for n, t in arrow]
                yield pa.RecordBatch.from_arrays(arrays, names + [n for n, _ in arrow])

    chosen = df.select(*[df[c].alias(n) for n, c in zip(names, keep, strict=True)], *[df[c].alias(f"t{i}") for i, c in enumerate(text_cols)])
    made = chosen.mapInArrow(run, schema)
    return made.toDF(*keep, *[f.name for f in added.fields])


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    return {
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.DoubleType: pa.float64(),
        T.StringType: pa.string(),
        T.BinaryType: pa.binary(),
        T.BooleanType: pa.bool_(),
    }[type(kind)]
