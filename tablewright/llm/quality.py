"""An interpretable text quality classifier based on RuleFit (Friedman and Popescu, 2008).

Shallow trees are trained on the `text_statistics` features. The decision path to each node is a
rule: a conjunction of threshold conditions. Lasso logistic regression drives most rule weights to
zero, and the remaining rules are compiled into a single column expression, so scoring a corpus
needs neither a Python UDF nor a shuffle.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.staging import stage, stage_with_metrics
from tablewright.llm.text_statistics import text_statistics

MAX_EXAMPLES = 50_000
TREES = 40
DEPTH = 3
LASSO_PENALTY = 0.001

_EXAMPLES_PER_TASK = 25_000
_SEED = 7


class Condition(NamedTuple):
    """A predicate that compares a text statistic to a threshold with ``>`` or ``<=``."""

    statistic: str
    is_above: bool
    threshold: float

    def sql(self, number_format: str = ".17e") -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:{number_format}}"

    def __str__(self) -> str:
        return self.sql(".4g")


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of good quality are the intercept plus the matching rules' weights."""

    intercept: float
    weights: Mapping[Rule, float]

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability (0 to 1) that ``text`` is of good quality.

        Only statistics referenced by a rule are computed, over the full text. Null text is scored
        as an empty string. All rows are preserved, and the score depends only on ``text``. An
        existing ``score`` column is replaced. Empty input returns no rows.
        """
        statistics = text_statistics(F.col("text"))
        used_names = sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )
        features = documents.drop("score").select(
            F.struct("*").alias("row"),
            *(statistics[name].alias(name) for name in used_names),
        )
        terms = [_indicator(rule) * weight for rule, weight in self.weights.items()]
        log_odds = _balanced_sum([F.lit(self.intercept), *terms])
        return features.select("row.*", (1 / (1 + F.exp(-log_odds))).alias("score"))


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    trees: int = TREES,
    max_depth: int = DEPTH,
    lasso_penalty: float = LASSO_PENALTY,
) -> RuleEnsemble:
    """Fit a rule ensemble on the ``text`` of documents whose ``doc_id`` has a 0 or 1 ``label``.

    At most ``max_examples`` labelled documents are sampled by id hash. Null ids, other label
    values and labels with no matching document are ignored, and duplicate rows count once.
    If no rule separates the classes, e.g. with a single class or no labels, every text is scored
    at the smoothed positive rate, which is 0.5 when there are no examples.
    """
    statistics = text_statistics(F.col("text"))
    examples, metrics = stage_with_metrics(
        _sample_examples(documents, labels, max_examples)
        .select(
            "doc_id",
            "label",
            *(value.alias(name) for name, value in statistics.items()),
        )
        .distinct(),
        good=F.count_if(F.col("label") == 1),
        bad=F.count_if(F.col("label") == 0),
    )
    baseline = RuleEnsemble(math.log((metrics["good"] + 1) / (metrics["bad"] + 1)), {})
    if not (metrics["good"] and metrics["bad"]):
        return baseline

    # Repartition and sort deterministically so the fit does not depend on the input partitioning.
    n_partitions = math.ceil((metrics["good"] + metrics["bad"]) / _EXAMPLES_PER_TASK)
    examples = examples.repartitionById(
        n_partitions, F.hash("doc_id")
    ).sortWithinPartitions("doc_id")
    rules = _generate_rules(examples, list(statistics), trees, max_depth)
    return _fit_lasso(examples, rules, lasso_penalty) if rules else baseline


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid = labels.filter(F.col("label").isin(0, 1)).select(
        "doc_id", F.col("label").cast("double")
    )
    matched = valid.distinct().join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled = stage(matched.orderBy(F.xxhash64("doc_id"), "label").limit(max_examples))
    return documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")


def _generate_rules(
    examples: DataFrame, features: Sequence[str], trees: int, max_depth: int
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, maxBins=128, seed=_SEED
    )
    model = forest.fit(
        examples.withColumn("features", array_to_vector(F.array(*features)))
    )
    # The PySpark API does not expose tree nodes, so read them from the JVM model.
    roots = (tree._call_java("rootNode") for tree in model.trees)
    return sorted(
        {
            tuple(sorted(path))
            for root in roots
            for path in _iter_decision_paths(root, features)
        }
    )


def _iter_decision_paths(node, features: Sequence[str]) -> Iterator[Rule]:
    """Yield the conditions on the path from ``node`` to each of its descendants."""
    if not node.numDescendants():
        return
    split = node.split()
    for is_above, child in ((False, node.leftChild()), (True, node.rightChild())):
        condition = Condition(
            features[split.featureIndex()], is_above, split.threshold()
        )
        yield (condition,)
        yield from (
            (condition, *path) for path in _iter_decision_paths(child, features)
        )


def _fit_lasso(
    examples: DataFrame, rules: Sequence[Rule], penalty: float
) -> RuleEnsemble:
    """Fit the rule weights with L1-regularised logistic regression.

    Examples with the same label and matching rules are aggregated into one weighted row, because
    the solver makes many passes over the data.
    """
    indicators = F.array(*map(_indicator, rules)).alias("met")
    patterns = stage(
        examples.select("label", indicators).groupBy("label", "met").count().coalesce(1)
    )
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1.0, standardization=False, weightCol="count"
    )
    sorted_patterns = patterns.sortWithinPartitions("label", "met")
    model = lasso.fit(sorted_patterns.withColumn("features", array_to_vector("met")))
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _indicator(rule: Rule) -> Column:
    return F.expr(" AND ".join(condition.sql() for condition in rule)).cast("double")


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns as a balanced tree to limit depth, as Spark traverses expressions recursively."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
