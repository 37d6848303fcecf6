"""Quality classifier made of few readable rules.

Boosted trees over text statistics are taken apart into their paths: each is a
rule, a conjunction of comparisons. A logistic model with a lasso penalty keeps the
rules that matter and weighs them. The result is a Spark column expression,
so scoring needs no model at run time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.statistics import NAMES
from loadcurve.sources.staging import stored

TREES, DEPTH = 8, 3
PENALTY = 0.002


@dataclass(frozen=True)
class Rule:
    """A conjunction of comparisons ``(statistic, above, threshold)`` and its weight."""

    tests: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    @property
    def fits(self) -> Column:
        return reduce(Column.__and__, [F.col(c) > t if above else F.col(c) <= t for c, above, t in self.tests])


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic score: the intercept and the weights of the rules that fit."""

    intercept: float
    rules: tuple[Rule, ...]

    @property
    def score(self) -> Column:
        """The probability of label 1 as a column over the statistics."""
        total = reduce(Column.__add__, [F.when(r.fits, F.lit(r.weight)).otherwise(0.0) for r in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def tree_rules(model: GBTClassifier) -> list[Rule]:
    """Every distinct path from a root to a node below it, in a fixed order."""
    found: set[Rule] = set()

    def walk(node, tests: tuple) -> None:
        if tests:
            found.add(Rule(tests))
        if node.subtreeDepth():
            name, threshold = NAMES[node.split().featureIndex()], node.split().threshold()
            walk(node.leftChild(), (*tests, (name, False, threshold)))
            walk(node.rightChild(), (*tests, (name, True, threshold)))

    for tree in model.trees:
        walk(tree._call_java("rootNode"), ())
    return sorted(found, key=lambda r: (len(r.tests), r.tests))


def fit_rules(training: DataFrame, seed: int = 1) -> RuleEnsemble:
    """A rule ensemble from ``label`` (0 or 1, double) and the statistics.

    With labels of one kind only, or none at all, no rule is learned and every text gets the
    share of label 1 (one half without labels).
    """
    training = stored(training.select("label", *NAMES), "rule_training").coalesce(4)
    share, n = training.agg(F.avg("label"), F.count("label")).first()
    if not n or share in (0, 1):
        share = min(max(share if n else 0.5, 1e-3), 1 - 1e-3)
        return RuleEnsemble(log(share / (1 - share)), ())
    rows = training.withColumn("features", array_to_vector(F.array(*NAMES)))
    rules = tree_rules(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=seed).fit(rows))
    fitting = rows.select("label", array_to_vector(F.array(*[r.fits.cast("double") for r in rules])).alias("features"))
    fitting = fitting.cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=50).fit(fitting)
    fitting.unpersist()
    kept = [Rule(r.tests, float(w)) for r, w in zip(rules, lasso.coefficients, strict=True) if w]
    return RuleEnsemble(float(lasso.intercept), tuple(kept))
