"""Mixing to target weights when documents belong to several domains in part.

A naive Bayes classifier learned from labelled documents gives each document a share in
every domain. Each document then gets a rate, how often it is to be used, such that the expected
tokens of every domain meet its target: a least-squares problem with rates of at
least 0, solved by projected gradient steps. Everything runs as DataFrame
operations; between steps only one number for each domain reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.sources.staging import stored

# Words that tell the domains apart, the most frequent ones.
VOCABULARY = 3_000
# A document is used so many times at most: more copies of a rare domain would be learned by heart.
MOST_COPIES = 16
# Labelled documents whose words are counted, on average, where there are more.
TRAINING_ROWS = 20_000
# The words of a text are no independent witnesses: they count as so many at most.
WITNESSES = 2
# The tokens to reach, over the fewest at which no domain has to shrink: so no document is left out to make room.
HEADROOM = 1.02
STEPS, TOLERANCE = 40, 1e-4
# Share of all tokens by which a domain may miss its target and still count as meeting it.
MET = 0.01


def words_of(text: str | Column) -> Column:
    """The white-space separated words of a text in lower case, in an array."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")


def most_frequent(counts: DataFrame, total: Column, most: int) -> DataFrame:
    """The ``most`` rows of ``counts`` with the highest ``total``; ties go to the lesser word.

    Totals are first counted in classes an eighth of a doubling wide, so that only rows near the top are sorted.
    """
    level = F.floor(F.log2(total) * 8)
    above, least = 0, None
    for found, n in sorted(counts.groupBy(level.alias("level")).count().dropna().collect(), reverse=True):
        above, least = above + n, found
        if above >= most:
            break
    top = counts if least is None else counts.where(level >= least)
    return top.orderBy(total.desc(), "word").limit(most)


def word_weights(
    labelled: DataFrame, domains: list[str], text_col: str = "text", domain_col: str = "domain", vocabulary: int = VOCABULARY
) -> DataFrame:
    """``word`` and ``weights``: for the ``vocabulary`` most frequent words the log probability in each domain."""
    rows = labelled.select(F.col(domain_col).alias("domain"), F.col(text_col).alias("text")).where(F.col("domain").isin(domains))
    # A random draw, not one by content, so that a text with very many copies can't fill the sample.
    rows = rows.where(F.rand(3) < TRAINING_ROWS / max(1, rows.count()))
    counts = rows.select("domain", F.explode(words_of("text")).alias("word")).where("word != ''").groupBy("word").pivot("domain", domains).count()
    counts = stored(counts.na.fill(0), "all_word_counts")
    top = stored(most_frequent(counts, sum(F.col(f"`{d}`") for d in domains), vocabulary), "word_counts")
    totals = top.agg(*[F.sum(f"`{d}`") for d in domains]).first()
    logs = [F.log((F.col(f"`{d}`") + 0.5) / F.lit(float((n or 0) + 0.5 * vocabulary))) for d, n in zip(domains, totals, strict=True)]
    return top.select("word", F.array(*logs).alias("weights"))


def memberships(docs: DataFrame, weights: DataFrame, n_domains: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``tokens`` (words) and ``shares`` (posterior probability of each domain) for every id of ``docs``.

    Rows that repeat an id count as one document. A text without a known word belongs to all domains alike.
    """
    words = docs.select(F.col(id_col).alias("id"), F.explode(words_of(text_col)).alias("word"))
    known = words.join(F.broadcast(weights), "word", "left")
    sums = [F.coalesce(F.sum(F.col("weights")[i]), F.lit(0.0)) for i in range(n_domains)]
    summed = known.groupBy("id").agg(
        F.count(F.when(F.col("word") != "", 1)).alias("tokens"), F.count("weights").alias("witnesses"), *[s.alias(f"s{i}") for i, s in enumerate(sums)]
    )
    fewer = F.least(F.lit(1.0), F.lit(float(WITNESSES)) / F.greatest("witnesses", F.lit(1)))
    best = F.greatest(*[F.col(f"s{i}") for i in range(n_domains)]) if n_domains > 1 else F.col("s0")
    odds = [F.exp((F.col(f"s{i}") - best) * fewer) for i in range(n_domains)]
    return summed.select("id", "tokens", F.transform(F.array(*odds), lambda x: x / sum(odds)).alias("shares"))


def fitted_rates(members: DataFrame, targets: list[float], total: float | None = None, most_copies: float = MOST_COPIES) -> tuple[Column, bool]:
    """The rate of each document as a column over ``shares``, and whether the domains meet their targets with it.

    ``targets`` weigh the domains; ``total`` is the number of tokens to reach, by default just over the least at which no
    domain has to shrink. Rates start at 1. Each step adds the error of the domain totals, scaled by the inverse of the
    domains' overlap, to all rates and brings them back between 0 and ``most_copies``. A domain that no document belongs to
    can't be filled and is left out; one too small for its target is filled as far as ``most_copies`` goes.
    """
    k = len(targets)
    share = [F.col("shares")[i] for i in range(k)]
    mass = [F.sum(F.col("tokens") * s) for s in share]
    overlap = [F.sum(F.col("tokens") * share[i] * share[j]) for i in range(k) for j in range(k)]
    found = np.array([x or 0.0 for x in members.agg(*mass, *overlap).first()])
    now, overlap = found[:k], found[k:].reshape(k, k)
    goal = np.where(now > 0, targets, 0.0)
    if not goal.any():
        return F.lit(1.0), False
    goal *= HEADROOM * (now[goal > 0] / goal[goal > 0]).max() if total is None else total / goal.sum()
    asked = goal
    goal = np.minimum(asked, most_copies * now)
    scale = np.linalg.pinv(overlap, rcond=1e-9)
    steps: list[list[float]] = []

    def rate() -> Column:
        out = F.lit(1.0)
        for step in steps:
            out = F.least(F.lit(float(most_copies)), F.greatest(F.lit(0.0), out + sum(s * F.lit(x) for s, x in zip(share, step, strict=True))))
        return out

    # Stop as well where a step gains nothing: then the documents can't meet the targets any better.
    missed, before = np.abs(goal - now).max(), np.inf
    while len(steps) < STEPS and TOLERANCE * goal.sum() < missed < 0.99 * before:
        steps.append((scale @ (goal - now)).tolist())
        now = np.array(members.withColumn("rate", rate()).agg(*[F.sum(F.col("tokens") * F.col("rate") * s) for s in share]).first())
        missed, before = np.abs(goal - now).max(), missed
    return rate(), bool(np.abs(asked - now).max() <= MET * asked.sum())


def mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    id_col: str = "doc_id",
    text_col: str = "text",
    domain_col: str = "domain",
    total: float | None = None,
    most_copies: float = MOST_COPIES,
) -> DataFrame:
    """``id_col``, ``n_tokens``, ``shares`` (domain to probability), ``rate``, ``copies`` and ``targets_met`` for every id of ``docs``.

    ``labelled`` has texts with their domain, of which about ``TRAINING_ROWS`` are used;
    ``targets`` gives each domain's weight. ``total`` is the number of tokens (words) wanted, where large domains
    may have to shrink; without it none does. ``targets_met`` is the same in every row: whether all domains come within ``MET`` of
    their targets, using no document more than ``most_copies`` times. ``copies`` is the rate rounded up or
    down by a hash of the id, so that it is met on average and the same in every run. Texts that
    are null or empty have no tokens, belong to all domains alike and change no total. No documents
    give no rows.
    """
    domains = sorted(targets)
    weights = word_weights(labelled, domains, text_col, domain_col)
    members = stored(memberships(docs, weights, len(domains), id_col, text_col), "memberships")
    whole = sum(targets.values())
    rate, met = fitted_rates(members, [targets[d] / whole for d in domains], total, most_copies)
    out = members.withColumn("rate", rate)
    draw = F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1_000_000)) / 1e6
    copies = (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("shares"))
    return out.select(F.col("id").alias(id_col), F.col("tokens").alias("n_tokens"), named.alias("shares"), "rate", copies.alias("copies"), F.lit(met).alias("targets_met"))
