"""Score text quality with a sparse, interpretable rule ensemble (RuleFit; Friedman and Popescu, 2008).

A random forest of shallow trees is trained on text statistics. Every path from a root to a node is a
rule: a conjunction of threshold conditions. Lasso logistic regression fits the rule weights and shrinks
most of them to zero, and the remaining rules are compiled into one column expression. Scoring a corpus
is a single scan without a shuffle.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_xor,
    col,
    expr,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from vacancylens.llm.columns import unique_column_name
from vacancylens.llm.forests import Forest, export_forest
from vacancylens.llm.shuffles import store
from vacancylens.llm.text_statistics import Statistics, text_statistics
from vacancylens.operators.relational import broadcast_if_small

THRESHOLD = 0.3
MAX_EXAMPLES = 50_000


class Condition(NamedTuple):
    """The range predicate ``above < statistic <= up_to``."""

    statistic: str
    above: float = -math.inf
    up_to: float = math.inf


Rule = tuple[Condition, ...]


def rule_to_sql(rule: Rule, prefix: str = "") -> str:
    """Render the rule as a Spark SQL predicate, prepending ``prefix`` to each statistic name."""
    bounds = (
        (name, op, bound)
        for name, *limits in rule
        for op, bound in zip((">", "<="), limits)
    )
    return " AND ".join(
        f"{prefix}{name} {op} {bound!r}D"
        for name, op, bound in bounds
        if math.isfinite(bound)
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds of label 1 are the ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, statistics_col: str) -> Column:
        """Build a column expression for the probability of label 1 from a ``text_statistics`` struct column."""
        prefix = f"`{statistics_col.replace('`', '``')}`."
        terms = (
            f"IF({rule_to_sql(rule, prefix)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        )
        return expr(f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))")

    def __str__(self) -> str:
        sorted_weights = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {rule_to_sql(rule)}" for rule, weight in sorted_weights
        )
        return "\n".join([f"{self.intercept:+.2f} always", *lines])


@dataclass(frozen=True)
class RuleSettings:
    """Training hyperparameters. Rules have at most ``depth`` conditions; a higher L1 ``penalty`` keeps fewer rules."""

    trees: int = 40
    depth: int = 3
    min_node_examples: int = 5
    penalty: float = 0.005


def train_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    settings: RuleSettings = RuleSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> RuleEnsemble:
    """Train a rule ensemble on at most ``max_examples`` labelled documents, sampled by hash.

    Features come only from the text. Labels are ignored unless they are 0 or 1 and have a non-null id.
    Labels are deduplicated, but each copy of a duplicate document is a separate example. Unless both
    classes are present, the model has no rules and predicts the smoothed proportion of label 1 for
    every text, which is 0.5 when there are no examples.
    """
    typed_labels = labels.select(
        col(doc_id).alias("id"), col(label).cast("double").alias("label")
    )
    sample = broadcast_if_small(
        _sample_by_hash(
            typed_labels.dropna().filter(col("label").isin(0, 1)), max_examples
        )
    )
    labelled_docs = docs.select(col(doc_id).alias("id"), col(text).alias("text")).join(
        sample, "id"
    )
    examples = store(
        labelled_docs.select(
            "id", "label", text_statistics("text").alias("statistics")
        ),
        "examples",
    )
    # Duplicate ids could exceed max_examples. Sorting by hash also makes the trees independent of input partitioning.
    examples = (
        examples.orderBy(xxhash64(*examples.columns))
        .limit(max_examples)
        .select("label", "statistics.*")
    )
    examples = store(examples, "examples")

    label_counts = dict(examples.groupBy("label").count().collect())
    rules = (
        _generate_candidate_rules(examples, settings) if len(label_counts) == 2 else []
    )
    if not rules:
        return RuleEnsemble(
            math.log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)), {}
        )
    return fit_rule_weights(examples, rules, settings.penalty)


def extract_rules(forest: Forest) -> list[Rule]:
    """Return the distinct rules for all paths from a root to a descendant, merging thresholds on the same statistic."""

    def iter_subtree_rules(node: int, path: dict[str, Condition]) -> Iterator[Rule]:
        if forest.left[node] == node:
            return
        name = Statistics._fields[forest.feature[node]]
        threshold = float(forest.threshold[node])
        _, lower, upper = path.get(name, Condition(name))
        conditions = Condition(name, lower, min(upper, threshold)), Condition(
            name, max(lower, threshold), upper
        )
        for child, condition in zip(
            (forest.left[node], forest.right[node]), conditions
        ):
            child_path = path | {name: condition}
            yield tuple(sorted(child_path.values()))
            yield from iter_subtree_rules(child, child_path)

    return sorted(
        {rule for root in forest.roots for rule in iter_subtree_rules(root, {})},
        key=lambda r: (len(r), r),
    )


def fit_rule_weights(
    examples: DataFrame, rules: list[Rule], penalty: float
) -> RuleEnsemble:
    """Fit lasso logistic regression on rows containing ``label`` and the statistics.

    Examples with the same label and matching rules are aggregated into one weighted row.
    """
    indicators = expr(
        f"array({', '.join(f'double({rule_to_sql(rule)})' for rule in rules)})"
    )
    patterns = examples.groupBy("label", indicators.alias("met")).count()
    patterns = store(
        patterns.hint("rebalance").sortWithinPartitions("label", "met"), "patterns"
    )

    # Deduplicate rules that match the same examples or their complement, as the lasso would split a weight among them.
    exploded = patterns.select(
        xxhash64("label", "met").alias("pattern"),
        posexplode("met").alias("rule", "holds"),
    )
    signatures = (
        bit_xor(when(col("holds") == outcome, col("pattern"))) for outcome in (0, 1)
    )
    splits = (
        exploded.groupBy("rule")
        .agg(sort_array(array(*signatures)).alias("split"))
        .collect()
    )
    distinct_indices = sorted(
        {tuple(split): index for index, split in sorted(splits, reverse=True)}.values()
    )

    features = array_to_vector(
        expr(f"array({', '.join(f'met[{index}]' for index in distinct_indices)})")
    )
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1.0, weightCol="count", tol=1e-5
    )
    model = lasso.fit(patterns.withColumn("features", features))
    weights = zip(distinct_indices, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rules[index]: weight for index, weight in weights if weight}
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, text: str = "text", output: str = "quality"
) -> DataFrame:
    """Add an ``output`` struct column with the ``score`` (the probability of label 1) and the text ``statistics``.

    Null and empty texts are scored normally, with all statistics equal to 0.
    """
    with_statistics = docs.withColumn(output, text_statistics(text))
    result = struct(
        model.probability(output).alias("score"), col(output).alias("statistics")
    )
    return with_statistics.withColumn(output, result)


def filter_by_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the documents whose quality score is greater than or equal to ``threshold``."""
    temp_col = unique_column_name(docs, "quality")
    return (
        score_quality(docs, model, text, temp_col)
        .filter(col(temp_col)["score"] >= threshold)
        .drop(temp_col)
    )


def _sample_by_hash(labels: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` distinct label rows with the lowest id hashes.

    A conservative pre-filter on the hash drops most rows before they reach the final task.
    """
    n_ids = labels.agg(approx_count_distinct("id")).first()[0]
    unit_hash = xxhash64("id") / 2.0**64 + 0.5
    return (
        labels.filter(unit_hash * n_ids <= 2 * size + 1000)
        .distinct()
        .orderBy(unit_hash, "id", "label")
        .limit(size)
    )


def _generate_candidate_rules(
    examples: DataFrame, settings: RuleSettings
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_node_examples,
        maxBins=128,
        seed=0,
    )
    model = forest.fit(
        examples.select(
            "label", array_to_vector(array(*Statistics._fields)).alias("features")
        )
    )
    return extract_rules(export_forest(examples.sparkSession, model))
