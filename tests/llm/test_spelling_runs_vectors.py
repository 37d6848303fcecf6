"""Spelling groups, repeated runs and exact top-k search, each against a plain version on random and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcurve.llm import periodic_runs, spelling, top_k


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i:] == b[i + 1 :] if len(a) < len(b) else a[i + 1 :] == b[i + 1 :]


def test_of_two_words_one_edit_apart_one_has_the_other_in_its_neighbourhood():
    def has(word: str, other: str) -> bool:
        return spelling.reduced_hash(other) in np.concatenate(list(spelling.neighbourhood(word))).tolist()

    rng = random.Random(3)
    for size in (1, 2, 5, 9):
        word = "".join(rng.choice("abcdefgé") for _ in range(size))
        for letter in "abzé":
            for i in range(size):
                assert has(word[:i] + letter + word[i:], word)
                other = word[:i] + letter + word[i + 1 :]
                assert has(word, other) or has(other, word)


def test_near_words_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(5, 7))) for _ in range(250)]
    # Also around the length from which words travel as digests.
    words += ["b" * n + end for n in range(spelling.LONG - 3, spelling.LONG + 4) for end in ("a", "é")]
    words = sorted(set(words))
    got = {tuple(r) for r in spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_a_chain_of_spellings_leads_to_its_most_frequent_end(spark):
    """The misspellings are made up for the test. Of two equally frequent neighbours the first in order is taken."""
    counts = {"harbour": 40, "harbor": 12, "harbr": 4, "window": 6, "vindow": 6, "Winter": 3, "wintes": 1, "plain": 3}
    texts = [" ".join([w] * n) for w, n in counts.items()] + [None, "", "...", "wintez. wintex, wintez! wintex wintez wintex"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = {r["word"]: (r["n"], r["form"], r["form_n"], r["n_near"], r["root"]) for r in spelling.spelling_groups(docs).collect()}
    assert got == {
        "harbour": (40, None, None, 1, "harbour"),
        "harbor": (12, "harbour", 40, 2, "harbour"),
        "harbr": (4, "harbor", 12, 1, "harbour"),
        "window": (6, None, None, 1, "window"),
        "vindow": (6, None, None, 1, "vindow"),
        "winter": (3, None, None, 2, "winter"),
        "wintez": (3, None, None, 2, "wintez"),
        "wintex": (3, None, None, 2, "wintex"),
        "plain": (3, None, None, 0, "plain"),
    }
    assert spelling.spelling_groups(docs.where("false")).count() == 0


def test_a_very_long_word_is_counted_and_paired(spark):
    word = "ab" * 20_000
    texts = [(word,)] * 6 + [(word[:-1],)] * 3
    got = {len(r["word"]): (r["n"], r["n_near"], len(r["root"])) for r in spelling.spelling_groups(spark.createDataFrame(texts, "text string")).collect()}
    assert got == {40_000: (6, 1, 40_000), 39_999: (3, 1, 40_000)}


def plain_runs(w: list[int], least: int) -> list[tuple[int, int, int]]:
    found: dict = {}
    for p in range(1, len(w) // 2 + 1):
        for s in range(len(w) - p):
            if s and w[s - 1] == w[s - 1 + p]:
                continue
            e = s
            while e + p < len(w) and w[e] == w[e + p]:
                e += 1
            if e + p - s >= max(least, 2 * p):
                found.setdefault((s, e + p - s), p)
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.mark.parametrize("least", [2, 12])
def test_runs_equal_those_found_period_by_period(least):
    rng = random.Random(5)
    for _ in range(60):
        texts = []
        for size in rng.choices([0, 1, 5, 12, 40, 200], k=4):
            w = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(size)]
            if size and rng.random() < 0.6:
                a = rng.randrange(size)
                p = rng.randint(1, max(1, (size - a) // 2))
                w = [w[i] if i < a else w[a + (i - a) % p] for i in range(size)]
            texts.append(w)
        got = periodic_runs.runs([np.array(t, np.int64) for t in texts], least)
        assert [tuple(r) for r in got.tolist()] == [(i, *r) for i, t in enumerate(texts) for r in plain_runs(t, least)]


def test_repeats_are_collapsed_to_their_first_period(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "PIECE_BYTES", 10)
    texts = ["so " + "row your boat\n" * 5 + "now", None, "", " \t", "é " * 12, "no repeats here"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id long, text string, periods string")
    got = {r["id"]: r for r in periodic_runs.with_runs(docs, ["id", "periods"]).collect()}
    assert [got[i]["collapsed"] for i in range(6)] == ["so row your boat now", "", "", "", "é", "no repeats here"]
    assert (got[0]["starts"], got[0]["lengths"], got[0]["periods"]) == ([1], [15], [3])
    assert [got[i]["n_words"] for i in range(6)] == [17, 0, 0, 0, 12, 3]
    assert periodic_runs.with_runs(docs.where("false"), ["id"]).count() == 0


@pytest.mark.parametrize("block", [top_k.BLOCK, 40])
def test_top_k_equals_scores_of_all_pairs(spark, block):
    """With close copies, many equal vectors, vectors of another length and incomplete ones."""
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.integers(-100, 100, (300, 12)))]
    rows += [(300 + i, (np.array(rows[i][1]) + rng.integers(-2, 3, 12)).tolist()) for i in range(100)]
    rows += [(400 + i, [50] * 12) for i in range(120)] + [(600, [1, 2]), (610, [3, 4]), (620, []), (630, [0] * 12)]
    odd = [(700, None), (710, [None] * 12), (None, [1] * 12), (0, [-1000] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = sorted(tuple(r) for r in top_k.top_k(table, F.col("vec_id") % 10 == 0, 4, block=block).collect())
    want = []
    for q, x in rows[::10] + rows[-3:]:
        scores = sorted((-int(np.dot(x, v)), i) for i, v in rows if i != q and len(v) == len(x)) if q % 10 == 0 else []
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:4], 1)]
    assert got == sorted(set(want))
    assert top_k.top_k(table.where("false"), F.col("vec_id") == 0).count() == 0


def test_reading_stops_before_the_lists_end():
    """With a close copy among the candidates only a part of the lists is read, and the copy is found."""
    rng = np.random.default_rng(7)
    vectors = rng.integers(-100, 100, (2000, 32)).astype(float)
    lists = top_k.SortedLists(np.arange(2000), vectors)
    ids, scores = lists.best(vectors[5], -1, 1, bar=float(vectors[5] @ vectors[5]))
    assert 5 in ids and len(ids) <= top_k.FEW and scores.max() == vectors[5] @ vectors[5]
