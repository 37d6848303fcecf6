"""Operators over all documents together: near duplicates, components, shards, mixing, and the pipeline's stages."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadcurve.llm import mixing, near_dedup, sharding
from loadcurve.llm.components import components


def roots(pairs: list[tuple[int, int]]) -> dict[int, int]:
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_components_of_random_graphs_and_a_long_path(spark):
    rng = random.Random(1)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)] + [(1000 + i, 1001 + i) for i in range(60)]
    pairs += [(2000, 2001 + i) for i in range(50)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame([*pairs, (None, 1)], "a long, b long")).collect()}
    assert got == {x: c for x, c in roots(pairs).items() if x in got} and {x for p in pairs for x in p if p[0] != p[1]} == set(got)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected_groups(docs: list[tuple[int, str | None]]) -> dict[int, int]:
    """Components from comparing every two documents."""
    sets = [(i, shingles(t)) for i, t in docs]
    near = [(i, j) for i, a in sets for j, b in sets if i < j and a and b and 100 * len(a & b) >= 85 * len(a | b)]
    return {i: i for i, _ in docs} | roots(near)


@pytest.mark.parametrize("block", [near_dedup.BLOCK_SHINGLES, 700])
def test_groups_equal_those_of_all_pairs(spark, block):
    """Chains of ever more edited copies, exact copies, short texts; also with groups cut into many blocks."""
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(3000)]
    docs: list[tuple[int, str | None]] = []
    for _ in range(6):
        words = [rng.choice(vocabulary) for _ in range(200)]
        for _ in range(rng.choice([2, 30])):
            docs.append((len(docs) * 7 % 1009, " ".join(words)))
            if rng.random() < 0.8:
                for _ in range(rng.choice([1, 2, 6])):
                    words[rng.randrange(200)] = rng.choice(vocabulary)
    docs += [(2000, None), (2001, ""), (2002, " \n"), (2003, "One two"), (2004, "one\ttwo"), (2005, "one three"), (2006, docs[0][1].upper())]
    out = near_dedup.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), block_shingles=block).collect()
    assert {r["doc_id"]: r["component_id"] for r in out} == expected_groups(docs)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in out)
    assert {r["doc_id"]: r["n_shingles"] for r in out} == {i: len(shingles(t)) for i, t in docs}


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    text = " ".join(f"v{i}" for i in range(30))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (3, text), (None, None)], "doc_id long, text string")
    assert sorted(map(str, near_dedup.near_duplicates(docs).select("doc_id", "component_id", "kept").toPandas().astype(str).values.tolist())) == sorted(
        map(str, [["3.0", "3.0", "True"], ["5.0", "3.0", "False"], ["5.0", "3.0", "False"], ["nan", "nan", "True"], ["nan", "nan", "True"]])
    )
    assert near_dedup.near_duplicates(docs.where("false")).count() == 0


def test_the_pipeline_keeps_one_of_two_texts_that_share_four_fifths(spark):
    """Pairs with 82 and 78 of 100 shingles in common: only the first is one document too many."""
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    docs = []
    for i, (common, own) in enumerate([(82, 9), (78, 11)] * 20):
        start = words(f"s{i}x", common + 4)
        docs += [(2 * i, " ".join(start + words("a", own))), (2 * i + 1, " ".join(start + words("b", own)))]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(docs, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, _ in docs if i % 4 != 1]


@pytest.mark.parametrize(("percent", "rows"), [(85, 6), (80, 5)])
def test_bands_miss_few_pairs_at_the_threshold(percent, rows):
    assert near_dedup.band_rows(percent) == rows


def test_few_true_pairs_are_given_up_before_the_exact_comparison():
    fewest = near_dedup.fewest_matches(24, 0.85, 1e-6)
    rng = np.random.default_rng(3)
    assert 5 < fewest < 15
    assert (rng.binomial(24, 0.85, 200_000) < fewest).mean() < 1e-4


def test_shards_have_exact_sizes_and_gapless_slots(spark):
    rows = [(i, f"t{i % 50}", "old") for i in range(1003)] + [(None, None, None)] * 4
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    out = sharding.shuffled_into_shards(df, 10, seed=1)
    got = out.toPandas()
    assert out.columns == ["doc_id", "text", "shard", "slot"]
    sizes = got.groupby("shard").size()
    assert sorted(sizes) == [100] * 3 + [101] * 7
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert got["doc_id"].dropna().nunique() == 1003
    again = sharding.shuffled_into_shards(df.repartition(7), 10, seed=1).toPandas()
    assert got.dropna().set_index("doc_id")["slot"].sort_index().equals(again.dropna().set_index("doc_id")["slot"].sort_index())
    assert sharding.shuffled_into_shards(df.where("false"), 10).count() == 0
    assert sharding.shuffled_into_shards(df.limit(3), 10).count() == 3


def test_the_communication_matrix_has_the_law_of_a_shuffle():
    rng = np.random.default_rng(4)
    draws = [sharding.drawn(rng, 30, 70, 20) for _ in range(20_000)]
    assert np.mean(draws) == pytest.approx(6, abs=0.05)
    assert np.var(draws) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.05)
    assert sharding.drawn(rng, 10**12, 10**13, 10**11) == pytest.approx(10**11 / 11, rel=1e-4)
    matrix = sharding.communication_matrix([5, 0, 7, 100], [28, 28, 28, 28], 0)
    assert matrix.sum(axis=1).tolist() == [5, 0, 7, 100] and matrix.sum(axis=0).tolist() == [28] * 4 and matrix.min() >= 0
    # Drawn in two steps, halves first, each number has the mean and spread of a single draw.
    cells = np.array([sharding.communication_matrix([20, 30, 50], [30, 70], i)[1, 0] for i in range(5_000)])
    assert cells.mean() == pytest.approx(9, abs=0.1) and cells.var() == pytest.approx(30 * 0.3 * 0.7 * 70 / 99, rel=0.1)


def test_shards_of_more_blocks_than_one_task_draws(spark, monkeypatch):
    monkeypatch.setattr(sharding, "GROUP", 3)
    got = sharding.shuffled_into_shards(spark.range(500), 7, blocks=20).toPandas()
    assert sorted(got.groupby("shard").size()) == [71] * 4 + [72] * 3 and got["id"].nunique() == 500
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))


def test_a_rare_domain_does_not_flood_the_corpus(spark):
    rows = [(i, "alpha ash apple", "a") for i in range(3000)] + [(3000, "bear bone brick", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    out = mixing.mixing_rates(docs, docs, {"a": 0.5, "b": 0.5}, most_copies=4).cache()
    assert out.where("doc_id = 3000").first()["copies"] <= 4
    assert out.where("doc_id < 3000 AND copies < 1").count() == 0 and not out.first()["targets_met"]


def test_rates_equal_the_least_squares_solution(spark):
    rng = np.random.default_rng(2)
    shares, tokens = rng.dirichlet([0.5, 0.5, 0.5], 200), rng.integers(10, 90, 200)
    members = spark.createDataFrame([(int(t), s.tolist()) for t, s in zip(tokens, shares, strict=True)], "tokens long, shares array<double>")
    now = tokens @ shares
    goal = now.sum() * 1.1 * np.array([0.3, 0.33, 0.37])
    rate, met = mixing.fitted_rates(members, (goal / goal.sum()).tolist(), total=float(goal.sum()))
    # The smallest change of the rates, weighted by tokens, that reaches the goal; no bound is touched here.
    root = np.sqrt(tokens)[:, None]
    change = np.linalg.lstsq((shares * root).T, goal - now, rcond=None)[0] / root[:, 0]
    assert met and (np.abs(change) < 1).all()
    got = [r[0] for r in members.select(rate).collect()]
    assert got == pytest.approx((1 + change).tolist(), abs=1e-3)


def test_the_most_frequent_words_are_those_of_a_full_sort(spark):
    rows = [(f"w{i}", 1 + i * i % 97) for i in range(3000)]
    counts = spark.createDataFrame(rows, "word string, n long")
    for most in (1, 40, 5000):
        got = [r["word"] for r in mixing.most_frequent(counts, F.col("n"), most).orderBy(F.desc("n"), "word").collect()]
        assert got == [w for w, _ in sorted(rows, key=lambda r: (-r[1], r[0]))[:most]]


def test_rates_meet_the_target_weights(spark):
    words = {"a": "alpha ash apple arrow", "b": "bear bone brick bridge", "c": "cloud coin copper crane"}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(words["aaaabbc"[i % 7]].split()) for _ in range(20)), "aaaabbc"[i % 7]) for i in range(700)]
    rows += [(1000 + i, "alpha ash apple bear bone brick", None) for i in range(50)] + [(2000, None, "a"), (2001, "", "b"), (None, "coin", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    targets = {"a": 0.2, "b": 0.3, "c": 0.5}
    out = mixing.mixing_rates(docs, docs, targets).cache()
    totals = [out.select(F.sum(F.col("n_tokens") * F.col("rate") * F.col("shares")[d])).first()[0] for d in targets]
    assert np.array(totals) / sum(totals) == pytest.approx(np.array([0.2, 0.3, 0.5]), abs=0.001)
    assert out.where("NOT targets_met").count() == 0
    assert out.where("rate < 0 OR abs(copies - rate) >= 1").count() == 0 and out.count() == len(rows)
    assert mixing.mixing_rates(docs.where("false"), docs, targets).count() == 0
    assert mixing.mixing_rates(docs, docs.where("false"), targets).count() == len(rows)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"score": F.lit("own"), "copy": F.lit(1), "log_words": F.lit("x")})
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert out.columns == docs.columns and 0 < out.count()
        if name in ("language", "quality"):
            good = labels.where("quality = 1").select("doc_id").distinct()
            before, after = (d.join(good, "doc_id", "left_semi").where("length(text) > 200").count() for d in (docs, out))
            assert after >= 0.98 * before
        if name == "near duplicates":
            assert out.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").count() == 0
        docs = out
    ids = corpus_pipeline.token_ids(spark, docs, folder)
    assert ids.count() == docs.count() and ids.where("n_tokens < 2").count() == 0
