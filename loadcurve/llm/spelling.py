"""Groups of words that are one edit apart, each led to its most frequent spelling.

1. Words are counted over all texts; rare ones go.
2. Every letter is hashed to one of a few symbols. That makes the words' neighbourhoods
   small: the strings one edit away from each reduced word are all made, each edit from
   one of its ends, which is not feasible over the real alphabet.
3. These strings are joined with the reduced vocabulary, and the pairs verified on
   the original words within the join.
4. Every word points to its most frequent neighbour when that is clearly more frequent.
   Following the pointers, twice as far in each step, gives the word's root.

Neighbourhoods are held as hashes. Different strings may share one; such pairs fail the check.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.text import BASE, mixed
from loadcurve.sources.staging import stored

# Symbols that letters are reduced to. More make larger neighbourhoods with fewer false pairs.
SYMBOLS = 8
# Letters of a text that are cut into words at once, and distinct words counted before they are passed on.
PIECE_CHARS = 1 << 20
COUNTED_WORDS = 200_000
# Neighbourhood entries passed on at once, and letters up to which a word is written beside each of them.
ENTRIES = 1 << 18
LONG = 60

LOWER_CASE = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
LETTERS = "a-zÀ-ÿ"


def pieces(text: str) -> Iterator[str]:
    """A text in parts of bounded size that cut no word."""
    outside = re.compile(f"[^{LETTERS}]")
    at = 0
    while at < len(text):
        edge = outside.search(text, at + PIECE_CHARS)
        end = edge.end() if edge else len(text)
        yield text[at:end]
        at = end


def word_counts(docs: DataFrame, shortest: int, text_col: str = "text") -> DataFrame:
    """``word``, ``n``: how often each word of at least ``shortest`` letters occurs in all texts.

    Words are counted within each task first, so the shuffle carries distinct words and not occurrences.
    """
    words = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for texts in batches:
            for text in texts.column(0):
                if text.is_valid:
                    for piece in pieces(text.as_buffer().to_pybytes().translate(LOWER_CASE).decode("utf-8", "replace")):
                        counts.update(words.findall(piece))
                        if len(counts) > COUNTED_WORDS:
                            yield batch(counts)
                            counts.clear()
        yield batch(counts)

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def reduced(word: str, symbols: int) -> np.ndarray:
    """The word's letters as numbers from 1 to ``symbols``."""
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return mixed(letters) % np.uint64(symbols) + np.uint64(1)


def _powers(n: int) -> np.ndarray:
    table = np.full(n + 1, BASE, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def reduced_hash(word: str, symbols: int = SYMBOLS) -> int:
    """A hash of the reduced word, as a signed 64-bit number."""
    letters = reduced(word, symbols)
    return int(np.sum(letters * _powers(len(letters))[:-1], dtype=np.uint64).astype(np.int64))


def neighbourhood(word: str, symbols: int = SYMBOLS) -> Iterator[np.ndarray]:
    """Hashes of the reduced word and of the strings one edit away from it, in parts of bounded size.

    An edit is made from one of its two ends only: a missing letter from the longer word, another letter from the
    word with the smaller symbol. So of two reduced words one edit apart exactly one has the other here.
    A hash is a sum over letters: an edit changes the sums before and after it and needs no new string.
    """
    letters = reduced(word, symbols)
    size, power = len(letters), _powers(len(letters))
    before = np.concatenate((np.zeros(1, np.uint64), np.cumsum(letters * power[:size], dtype=np.uint64)))
    # The letters after place i moved one place down.
    down = np.concatenate((np.cumsum((letters[1:] * power[: size - 1])[::-1], dtype=np.uint64)[::-1], np.zeros(1, np.uint64)))
    raised = np.arange(1, symbols, dtype=np.uint64)[None, :]
    yield before[-1:].astype(np.int64)
    width = max(1, ENTRIES // symbols)
    for at in range(0, size, width):
        i = np.arange(at, min(size, at + width))
        possible = letters[i][:, None] + raised <= symbols
        replaced = (before[-1] + raised * power[i][:, None])[possible]
        yield np.unique(np.concatenate((replaced, before[i] + down[i]))).astype(np.int64)


def _with_hashes(words: DataFrame, of: str, name: str, symbols: int, around: bool) -> DataFrame:
    """``name`` (the column ``name`` of ``words``) and ``key``: the hash of the reduced word ``of``, or those of its whole neighbourhood."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries(rows: list[int], parts: list[np.ndarray]) -> pa.RecordBatch:
            kept = names.take(pa.array(np.repeat(rows, [len(p) for p in parts])))
            return pa.RecordBatch.from_arrays([kept, pa.array(np.concatenate(parts))], [name, "key"])

        for batch in batches:
            names, rows, parts, size = batch.column(0), [], [], 0
            for i, word in enumerate(batch.column(1).to_pylist()):
                for part in neighbourhood(word, symbols) if around else [np.array([reduced_hash(word, symbols)])]:
                    rows.append(i)
                    parts.append(part)
                    size += len(part)
                    if size >= ENTRIES:
                        yield entries(rows, parts)
                        rows, parts, size = [], [], 0
            if parts:
                yield entries(rows, parts)

    return words.select(name, F.col(of).alias("of")).mapInArrow(expand, f"{name} string, key long")


def near_words(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """``word``, ``near`` for every two words (distinct in ``vocabulary``) exactly one edit apart, both ways round.

    Words of more than ``LONG`` letters travel as digests, as each would be copied beside every string of its neighbourhood.
    """
    size = F.char_length("word")
    short = vocabulary.where(size <= LONG + 1).select("word", F.col("word").alias("near"))
    around, there = _with_hashes(short, "word", "word", symbols, True), _with_hashes(short, "near", "near", symbols, False)
    one_edit = F.levenshtein("word", "near", 1) == 1
    pairs = around.join(there, (around["key"] == there["key"]) & one_edit).select("word", "near")

    long = vocabulary.where(size >= LONG).select("word", F.sha2("word", 256).alias("one"), F.sha2("word", 256).alias("two"))
    around, there = _with_hashes(long, "word", "one", symbols, True), _with_hashes(long, "word", "two", symbols, False)
    close = around.join(there, "key").where("one != two").select("one", "two").distinct()
    close = close.join(long.select("one", "word"), "one").join(long.select("two", F.col("word").alias("near")), "two")
    once = pairs.unionByName(close.where(one_edit).select("word", "near")).select(F.array_sort(F.array("word", "near")).alias("pair")).distinct()
    both = F.explode(F.array(F.struct(F.col("pair")[0], F.col("pair")[1]), F.struct(F.col("pair")[1], F.col("pair")[0])))
    return once.select(both.alias("x")).select(F.col("x.col1").alias("word"), F.col("x.col2").alias("near"))


def roots(forms: DataFrame) -> DataFrame:
    """``word``, ``root``: where the pointers ``word`` -> ``form`` lead in the end. They must not form circles.

    Every pass doubles the steps that a pointer spans.
    """
    far = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = far.select(F.col("word").alias("root"), F.col("root").alias("next"))
        far = stored(far.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if far.where("moved").isEmpty():
            return far.select("word", "root")
        far = far.select("word", "root")


def spelling_groups(
    docs: DataFrame, shortest: int = 5, fewest: int = 3, times: int = 2, symbols: int = SYMBOLS, text_col: str = "text"
) -> DataFrame:
    """``word``, ``n``, ``form``, ``form_n``, ``n_near``, ``root`` for every frequent word of all texts.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased; those of at
    least ``shortest`` letters that occur at least ``fewest`` times are grouped. Two words
    are near when one letter inserted, deleted or replaced turns one into the other. ``form`` is the
    near word with the largest count (the first in code-point order where several have it) if it occurs at
    least ``times`` (2 or more) times as often, else null; ``root`` is the end of the chain of forms.
    Null texts, and texts without such words, add nothing; an empty table gives no rows. Rows that
    repeat a text count each.
    """
    if times < 2:
        raise ValueError("times must be 2 or more")
    vocabulary = stored(word_counts(docs, shortest, text_col).where(F.col("n") >= fewest), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form"))).alias("best")
    counts = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = near_words(vocabulary, symbols).join(counts, "near").groupBy("word").agg(F.count("near").alias("n_near"), best)
    table = vocabulary.join(near, "word", "left")
    clear = -F.col("best.minus_n") >= times * F.col("n")
    table = stored(
        table.select(
            "word",
            "n",
            F.when(clear, F.col("best.form")).alias("form"),
            F.when(clear, -F.col("best.minus_n")).alias("form_n"),
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        ),
        "forms",
    )
    found = roots(table.where("form IS NOT NULL"))
    return table.join(found, "word", "left").withColumn("root", F.coalesce("root", "word"))
