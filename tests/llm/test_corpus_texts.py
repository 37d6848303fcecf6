"""Operators that judge or encode single texts: fingerprints, rules, URLs, languages, subwords, toxicity, quality."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcurve.llm import fingerprints, language_id, piece_codec, quality_classifier, quality_rules, statistics, toxicity, url_filter
from loadcurve.llm.statistics import NAMES, bounded_sample, held_out, rows_with_ids, text_statistics, with_statistics
from loadcurve.llm.text import shingle_set

# Texts made up for these tests: empty ones, odd white space, signs of several scripts, and no space at all.
ODD = [None, "", " ", "\n", "a", "  two  spaces ", "tab\tand\nlines\n\nlines\n", "é€😀 中文 ", "▁mark ▁▁ \x00", "x" * 5000, "no.spaces," * 300]


def prose(rng: random.Random, words: str, n: int) -> str:
    return " ".join(rng.choice(words.split()) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", None), (3, "\n", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")


def test_a_late_change_leaves_early_chunks_alone():
    rng = random.Random(1)
    text = bytes(rng.randrange(97, 123) for _ in range(6000))
    edited = text[:3000] + b"some inserted words" + text[3000:]
    one, two = fingerprints.fingerprint(text), fingerprints.fingerprint(edited)
    assert fingerprints.contained(one, two) > 0.97
    assert fingerprints.contained(one, one) == 1
    assert fingerprints.contained(one, fingerprints.fingerprint(text[:2000])) == pytest.approx(1 / 3, abs=0.03)
    assert fingerprints.contained(one, fingerprints.fingerprint(bytes(rng.randrange(97, 123) for _ in range(6000)))) == 0


def test_chunks_cover_the_text_within_the_size_limits():
    rng = random.Random(2)
    for n in (0, 1, 8, 9, 500, 5000):
        text = bytes(rng.randrange(256) for _ in range(n))
        ends = fingerprints.cuts(text)
        sizes = np.diff([0, *ends])
        assert (ends[-1] if ends else 0) == n
        assert all(sizes[:-1] >= fingerprints.LEAST) and all(sizes <= fingerprints.MOST)


def test_fingerprints_of_odd_texts(odd_docs):
    out = fingerprints.with_fingerprints(odd_docs, {"text": "fingerprint"}, ["doc_id"])
    out = out.withColumn("own", fingerprints.containment("fingerprint", "fingerprint")).collect()
    assert len(out) == odd_docs.count() and all(r["own"] == 1 for r in out)
    assert {r["fingerprint"] for r in out if r["doc_id"] in (0, 1)} == {""}
    assert fingerprints.contained("", fingerprints.fingerprint(b"x")) == 0


def plain_counts(text: str) -> tuple:
    """The counts of the quality rules, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    repeated = sum(line in lines[:i] and bool(re.search(r"[^\x20\x09-\x0D]", line)) for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_rule_counts_agree_with_counting_word_by_word():
    rng = random.Random(3)
    texts = [t or "" for t in ODD if t is None or len(t) < 4000]
    texts += ["".join(rng.choice(["a ", "b ", "é ", "a b c ", "#x ", "\n", "\x0b", "　"]) for _ in range(60)) for _ in range(100)]
    for text in texts:
        assert quality_rules.base_counts(text.encode()) == plain_counts(text)


def test_rules_keep_prose_and_reject_what_trusted_texts_lack(spark):
    rng = random.Random(4)
    good = [(i, prose(rng, "the quick brown fox jumps over a lazy dog while rain falls on old stones", 80)) for i in range(60)]
    # Made-up advertising in capitals.
    bad = [(100 + i, prose(rng, "BUY!! NOW$$ CHEAP|| >>CLICK<< WIN%%", 80)) for i in range(30)]
    docs = spark.createDataFrame([*good, *bad, (200, None), (201, "too short")], "doc_id long, text string")
    out = {r["doc_id"]: r for r in quality_rules.judged(docs, docs.where("doc_id < 40")).collect()}
    assert [out[i]["kept"] for i, _ in good] == [not out[i]["base_failed"] for i, _ in good]
    assert sum(out[i]["kept"] for i, _ in good) > 50
    assert not any(out[i]["kept"] for i in [*range(100, 130), 200, 201])
    assert quality_rules.judged(docs.where("false"), docs).count() == 0
    assert quality_rules.judged(docs, docs.where("false")).where("ratio != 0").count() == 0


def glob_pattern(glob: str) -> str:
    return "(?s)" + "".join({"**": ".*", "*": "[^/]*"}.get(p, re.escape(p)) for p in re.split(r"(\*\*|\*)", glob))


def test_wildcards_agree_with_regular_expressions():
    rng = random.Random(5)
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(rng.randrange(n)))
    globs = ["**", "*", "a", "", "a*b**", "**/x**y", *[draw("ab/*", 9).replace("***", "**") for _ in range(60)]]
    texts = ["", "a", *[draw("ab/cé", 12) for _ in range(300)]]
    fits = url_filter.Globs(globs).fits(texts)
    for text, row in zip(texts, fits, strict=True):
        for glob, fit in zip(globs, row, strict=True):
            assert fit == bool(re.fullmatch(glob_pattern(glob), text)), (glob, text)


def test_the_longest_site_rule_decides(spark):
    rules = [url_filter.SiteRule("allow", "com"), url_filter.SiteRule("block", "shop.com", "/en/"), url_filter.SiteRule("allow", "www.shop.com", "/en/")]
    # Addresses made up for this test.
    want = {
        "http://SHOP.com/en/1": ("shop.com", "/en/1", "shop.com/en/", "block"),
        "http://a.shop.com/en/": ("a.shop.com", "/en/", "shop.com/en/", "block"),
        "https://www.shop.com/en/?q=/": ("www.shop.com", "/en/", "www.shop.com/en/", "allow"),
        "http://myshop.com/en/": ("myshop.com", "/en/", "com/", "allow"),
        "http://shop.com": ("shop.com", "", None, "allow"),
        "http://x.org/a.com/b": ("x.org", "/a.com/b", None, "allow"),
        "http://big-casino.org/": ("big-casino.org", "/", None, "block"),
        "http://x.org/wp-admin/1#t": ("x.org", "/wp-admin/1", None, "block"),
        "shop.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "other") for u in want], "url string, rule string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.with_verdicts(pages, rules).collect()}
    assert got == want


def test_host_words_count_only_where_they_stand_alone(spark):
    # Addresses made up for this test.
    blocked = ["bets-online.net/", "pills24.org/", "Free-Bets.info", "x.poker/a", "onlinecasino.org/", "a.org/Login", "a.org/b.JPG", "ads.a.org:80/"]
    allowed = ["downloads-x.org/", "threads-x.org/", "alphabets.org/", "essex-news.org/", "a.org/ads/casino", "oil-spills.org/", "a.org/b.html"]
    pages = spark.createDataFrame([("http://" + u,) for u in blocked + allowed], "url string")
    got = {r["url"][7:]: r["verdict"] for r in url_filter.with_verdicts(pages, []).collect()}
    assert got == dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")


def test_default_rules_leave_clean_pages_alone(spark):
    # Addresses made up for this test.
    blocked = [
        *("a.org/%6Cogin", "a.org/login/", "a.org/login.php", "a.org/shop/cart", "a.org/Checkout/2", "a.org/x%2Ejpg", "cheap-pills.com/a"),
        *("adult-x.net/", "spam-farm.com/", "ads-track.com/", "free-bets.com/", "casino-win.com/", "poker-slots.org/", "ads.a.org/", "sex24.org/"),
    ]
    allowed = [
        *("a.org/cartoons/1", "a.org/cartography", "a.org/carthage", "a.org/loginov-biography", "a.org/checkouts-of-books", "a.org/jpg", "a.org/100%"),
        *("adult-education.org/", "sex-education.org/", "pill-museum.org/", "poker.org:8080/", "spam-recipes.org/", "jackpot-mine-history.org/"),
    ]
    pages = spark.createDataFrame([("http://" + u,) for u in blocked + allowed], "url string")
    got = {r["url"][7:]: r["verdict"] for r in url_filter.with_verdicts(pages, []).collect()}
    assert got == dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")


@pytest.fixture(scope="module")
def pieces():
    return language_id.piece_vocabulary(os.environ["TOKENIZER_DIR"])


def test_a_word_sums_over_all_its_segmentations():
    lattice = language_id.Lattice(["a", "ab", "b", "▁", "▁a"])
    p = np.arange(lattice.size, dtype=float)[:, None] / 10
    p[1] = 0
    a, ab, b, start, start_a = p[2:, 0]
    words = ["▁ab", "▁", "▁ba"]
    got = {w: language_id.forward(lattice.find(points), p)[-1][k, 0] for at, points in language_id.by_length(words) for k, w in enumerate(np.array(words)[at])}
    assert got["▁ab"] == pytest.approx(start * a * b + start * ab + start_a * b)
    assert got["▁ba"] == pytest.approx(start * b * a)


def test_long_words_are_fitted_to_their_end():
    lattice = language_id.Lattice(["a", "b", "▁"])
    a, b = language_id.fitted(lattice, {"a" * 24 + "b" * 24: 5})[2:4]
    assert b == pytest.approx(a)


def test_a_language_of_long_documents_only_is_learned(spark, pieces):
    rng = random.Random(7)
    en, de = "the house of my father stands near the old river", "das haus meines vaters steht nahe am alten fluss"
    docs = [("en", prose(rng, en, 30)) for _ in range(20)] + [("de", prose(rng, de, 5000)) for _ in range(3)]
    model = language_id.fit_languages(spark.createDataFrame(docs, "lang string, text string"), pieces)
    assert model.predict([de.encode(), en.encode()])[0] == ["de", "en"]


def test_languages_are_told_apart_on_held_out_texts(spark, pieces, odd_docs):
    rng = random.Random(6)
    words = {
        "en": "the house of my father stands near the old river and we walk there often with friends",
        "de": "das haus meines vaters steht nahe am alten fluss und wir gehen dort oft mit freunden",
        "fr": "la maison de mon père est près de la vieille rivière et nous y allons souvent avec des amis",
    }
    rows = [(lang, prose(rng, w, 30)) for lang, w in words.items() for _ in range(40)]
    docs = spark.createDataFrame([*rows, (None, "unlabelled"), ("en", None)], "lang string, text string")
    model = language_id.fit_languages(docs, pieces)
    test = spark.createDataFrame([(lang, prose(rng, w, 8)) for lang, w in words.items() for _ in range(20)], "lang string, text string")
    assert language_id.with_language(test, model, ["lang"]).where("lang = lang_pred AND score > 0.6").count() == 60
    odd = {r["doc_id"]: r for r in language_id.with_language(odd_docs, model, odd_docs.columns).collect()}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["score"] == 0 for i in range(4))
    assert odd[9]["lang_pred"] in words
    none = language_id.fit_languages(docs.where("false"), pieces)
    assert {r["lang_pred"] for r in language_id.with_language(test, none, ["lang"]).collect()} == {"und"}


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(model_file):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model_file)
    codec = piece_codec.Codec(piece_codec.Vocabulary.read(model_file))
    rng = random.Random(7)
    some = [library.id_to_piece(i).replace("▁", " ") for i in range(300, 32_000)]
    texts = [t or "" for t in ODD] + [" " * k + "the" + " " * k + "中" for k in range(60)] + [" " * 200]
    texts += ["".join(rng.choice("abcdeinrst    \n.,?01▁éß中日😀-_") for _ in range(rng.randrange(60))) for _ in range(800)]
    texts += ["".join(rng.choice(some) for _ in range(rng.randrange(20))) for _ in range(800)]
    for text, ids in zip(texts, codec.encode([t.encode() for t in texts]), strict=True):
        want = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert codec.decode(ids) == library.decode(want)
    for _ in range(500):
        ids = [rng.randrange(32_000) if rng.random() < 0.5 else rng.randrange(260) for _ in range(6)]
        assert codec.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_round_trip_of_odd_texts(odd_docs, model_file):
    vocabulary = piece_codec.Vocabulary.read(model_file)
    out = piece_codec.with_ids(odd_docs, vocabulary, ["doc_id", "text"], decode=True).withColumn("n", piece_codec.id_count()).collect()
    assert all(r["decoded"] == (r["text"] or "").replace("▁", " ") for r in out)
    assert {r["n"] for r in out if not r["text"]} == {2}


def test_toxic_words_are_learned_and_found_in_disguise(spark):
    rng = random.Random(8)
    plain = "we met at noon and talked about the garden for a while before it rained"
    # Made-up insults stand in for real ones.
    rows = [(i, prose(rng, plain, 40) + (" you grobnik. " if i % 4 == 0 else " "), float(i % 4 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "id long, text string, label double")
    lexicon = toxicity.toxic_lexicon(docs)
    assert "grobnik" in lexicon
    words = frozenset(["grobnik"])
    named = lambda t: dict(zip(toxicity.NAMES, toxicity.features(t.encode(), words), strict=True))
    assert named("You are a Grobnik!")["near_person"] == 1 and named("gr0bn1k")["disguised"] == 1 and named("grooobnik")["disguised"] == 1
    assert named("") == dict.fromkeys(toxicity.NAMES, 0.0)
    # Every hit of a long text counts: here a person stands near the last two only.
    far = " ".join([lexicon[0]] * 2000 + ["filler"] * 3 + ["you"])
    assert (named(far)["near_person"], named(far)["hits"]) == (2.0, 2000.0)
    table = toxicity.with_features(docs, lexicon, ["id", "label"])
    model = toxicity.fit_toxicity(table)
    scored = model.scored(table)
    assert scored.where("(score >= 0.7) = (label = 1) AND score BETWEEN 0 AND 1").count() == 300
    assert toxicity.fit_toxicity(table.where("label = 0")).scored(table).where("score = 0").count() == 300
    assert toxicity.toxic_lexicon(docs.where("false")) == []


def test_rules_of_the_quality_classifier(spark, odd_docs):
    rng = random.Random(9)
    rows = [(i, prose(rng, "The sea was calm, and old boats lay on the sand.", 60), 1.0) for i in range(150)]
    # Made-up junk.
    rows += [(500 + i, prose(rng, "WIN!! BIG$$ >>GO<< 999", 60), 0.0) for i in range(150)]
    docs = spark.createDataFrame(rows, "id long, text string, label double")
    table = with_statistics(docs, ["id", "label"])
    model = quality_classifier.fit_rules(table.where("id % 3 != 1"))
    assert model.rules
    assert table.where(F.expr("id % 3 = 1")).where((model.score >= 0.5) != (F.col("label") == 1)).count() == 0
    assert with_statistics(odd_docs, ["doc_id"]).where(model.score.between(0, 1)).count() == odd_docs.count()
    assert quality_classifier.fit_rules(table.where("false")).rules == ()
    assert text_statistics(b"") == [0.0] * len(NAMES)


def test_a_third_of_the_ids_is_held_out_and_samples_are_bounded(spark):
    import zlib

    ids = spark.range(300).select(F.col("id"), held_out("id").alias("out")).collect()
    assert all(r["out"] == (zlib.crc32(str(r["id"]).encode()) % 3 == 1) for r in ids)
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (3, 0), (4, 7)], "doc_id long, toxic int")
    assert {tuple(r) for r in bounded_sample(labels, "doc_id", "toxic").collect()} == {(1, 1.0), (3, 0.0)}
    assert bounded_sample(labels, "doc_id", "toxic", 1).count() == 1


def test_words_made_to_share_a_hash_are_told_apart():
    """Two words of a and b in Thue-Morse order: sums of their letters' powers are equal modulo 2**64 for every base."""
    from sentencepiece import SentencePieceProcessor

    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    two = one.translate({97: "b", 98: "a"})
    assert not set(shingle_set(one.encode(), 5)) & set(shingle_set(two.encode(), 5))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = piece_codec.Codec(piece_codec.Vocabulary.read(path)).encode([f"{one} {two}".encode()])[0]
    want = SentencePieceProcessor(model_file=path).encode(f"{one} {two}", add_bos=True, add_eos=True)
    assert np.frombuffer(got, "<u4").tolist() == want


def test_all_trusted_documents_form_the_target(spark, monkeypatch):
    """Made-up texts, all of them trusted: the target's n-gram counts are those of the corpus, however many there are."""
    seen = []
    monkeypatch.setattr(quality_rules, "log_ratios", lambda counts: seen.append(counts) or np.zeros(quality_rules.BUCKETS))
    docs = spark.range(20_500).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    quality_rules.judged(docs, docs)
    assert seen[0][0].sum() > 0 and (seen[0][0] == seen[0][1]).all()


def test_only_texts_asked_for_are_shuffled(spark, monkeypatch):
    """Rows are found by their ids, also where many ids share a bit; the others never reach the shuffle."""
    rows = spark.range(30_000).select((F.col("id") % 20_000).alias("doc_id"), F.lit("text").alias("text"))
    rows = rows.union(spark.createDataFrame([(None, "no id")], "doc_id long, text string"))
    ids = spark.createDataFrame([(i % 2000 * 7,) for i in range(4000)] + [(None,), (-1,)], "doc_id int")
    want = sorted(i % 20_000 for i in range(30_000) if i % 20_000 < 14_000 and i % 20_000 % 7 == 0)
    for bits in (statistics.FILTER_BITS, 1 << 12):
        monkeypatch.setattr(statistics, "FILTER_BITS", bits)
        found = rows_with_ids(rows, ids, "doc_id")
        assert sorted(r["doc_id"] for r in found.collect()) == want
    # The filter, joined where the rows are, comes before the shuffle to the ids.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("strategy=shuffle_hash") < plan.index("strategy=broadcast")


def test_ngram_counts_add_up_over_partitions(spark):
    """Made-up texts, one of them longer than there are buckets, in more partitions than texts."""
    texts = [*ODD, "long text " * 7000]
    want = sum(np.bincount(quality_rules.ngram_buckets((t or "").encode()), minlength=quality_rules.BUCKETS) for t in texts)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for parts in (1, 20):
        assert (quality_rules.ngram_counts(docs.repartition(parts), "text") == want).all()
    assert not quality_rules.ngram_counts(docs.where("false"), "text").any()
