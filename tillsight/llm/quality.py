"""Score the quality of texts with a sparse ensemble of readable rules.

Statistics of the whole text (shares of symbols, capitals and digits, variety of
words and lines, lengths) are plain column expressions.  A small random forest
is fitted to labelled texts; every path from a root gives a rule, a conjunction
of bounds on statistics.  A logistic regression with an L1 penalty over all rules
keeps few of them.  The result is again a plain column expression, so scoring a
corpus is one pass over the texts inside Spark's generated code.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import written

Bound = tuple[str, str, float]  # statistic, "<=" or ">", limit


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text; null counts as empty and empty texts have 0 everywhere."""
    text = F.coalesce(text, F.lit(""))
    length = F.length(text)
    words, lines = F.split(text, r"\s+"), F.split(text, r"\n")
    only = lambda others: F.length(F.regexp_replace(text, others, ""))
    share = lambda part, whole: F.when(length == 0, 0.0).otherwise(part / whole)
    return {
        "characters": F.log1p(length),
        "symbols": share(only(r"[\p{L}\p{N}\s]+"), length),
        "capitals": share(only(r"[^\p{Lu}]+"), length),
        "digits": share(only(r"[^0-9]+"), length),
        "word_length": share(length, F.size(words)),
        "word_variety": share(F.size(F.array_distinct(words)), F.size(words)),
        "line_variety": share(F.size(F.array_distinct(lines)), F.size(lines)),
        "line_length": share(length, F.size(lines)),
    }


@dataclass
class RuleEnsemble:
    """Weighted rules; ``score`` turns them into a column expression."""

    intercept: float
    rules: list[tuple[float, tuple[Bound, ...]]]

    def score(self, text: str = "text") -> Column:
        """Probability of the positive label as one expression over a text column."""
        stats = F.struct(*[c.alias(n) for n, c in statistics(F.col(text)).items()])
        # Inside transform() each statistic is computed once, however many rules use it.
        logit = lambda s: reduce(add, (w * _holds(rule, s).cast("double") for w, rule in self.rules), F.lit(self.intercept))
        return F.transform(F.array(stats), lambda s: 1 / (1 + F.exp(-logit(s))))[0]


def _holds(rule: tuple[Bound, ...], stats: Column) -> Column:
    return reduce(and_, (stats[n] <= limit if side == "<=" else stats[n] > limit for n, side, limit in rule))


def tree_rules(description: str, names: list[str]) -> list[tuple[Bound, ...]]:
    """All distinct root paths of the trees in a forest's printed form."""
    rules, path = {}, []
    for line in description.splitlines():
        if match := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(match[1])
            path = [(d, b) for d, b in path if d < depth]
            path.append((depth, (names[int(match[2])], match[3], float(match[4]))))
            rules[tuple(b for _, b in path)] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def fit_rules(texts: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001, seed: int = 4) -> RuleEnsemble:
    """Fit the ensemble to ``text, label`` rows (label 0 or 1).

    If all labels are equal or there are none, every text scores the share of
    ones (0.5 without rows).
    """
    names = list(statistics(F.col("text")))
    stats = written(texts.select("label", *[c.alias(n) for n, c in statistics(F.col("text")).items()]), "statistics")
    count, ones = stats.agg(F.count("*"), F.sum("label")).first()
    if not count or ones in (0, count):
        share = min(max(ones / count, 1e-6), 1 - 1e-6) if count else 0.5
        return RuleEnsemble(math.log(share / (1 - share)), [])
    vectors = stats.coalesce(4).select("label", array_to_vector(F.array(*names)).alias("features")).cache()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(vectors)
    vectors.unpersist()
    rules = tree_rules(forest.toDebugString, names)
    row = F.struct(*names)
    holds = stats.select("label", row.alias("s")).select(
        "label", array_to_vector(F.array(*[_holds(r, F.col("s")).cast("double") for r in rules])).alias("features")
    ).coalesce(4).cache()
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100).fit(holds)
    holds.unpersist()
    kept = [(float(w), r) for w, r in zip(model.coefficients, rules) if w]
    return RuleEnsemble(float(model.intercept), kept)
