"""A classifier made of a small set of weighted rules, evaluated as a single Spark expression.

Each root-to-node path in a random forest is a candidate rule. L1-regularized (lasso) logistic
regression then fits the rule weights, shrinking most to zero. See Friedman and Popescu,
"Predictive Learning via Rule Ensembles" (2008).
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworks.operators.frames import cached

NUM_TREES = 30
MAX_DEPTH = 3

_ROWS_PER_TASK = 20_000


@dataclass(frozen=True, order=True)
class Condition:
    """A split predicate: ``column > threshold`` if ``above``, else ``column <= threshold``."""

    column: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"`{self.column}` {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions. Its string form is a SQL predicate."""

    conditions: tuple[Condition, ...] = ()

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def narrowed(self, new: Condition) -> "Rule":
        """Return a copy with the condition added, replacing any on the same column and direction.

        Replacing is safe because the deeper split in a tree is always the tighter one.
        """
        others = [
            c for c in self.conditions if (c.column, c.above) != (new.column, new.above)
        ]
        return Rule(tuple(sorted([*others, new])))


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of label 1 are the intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self) -> Column:
        """Return the probability of label 1, computed from the columns the rules reference."""
        terms = [
            f"if({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-F.expr(_balanced_sum([f"{self.intercept!r}D", *terms]))))


def fit_rule_ensemble(examples: DataFrame, columns: Sequence[str]) -> RuleEnsemble:
    """Fit a rule ensemble on non-null numeric feature columns and a ``label`` of 0 or 1.

    If either class is missing, the model has no rules and predicts the smoothed positive rate.
    """
    n_rows, n_positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    prior = RuleEnsemble(math.log((n_positives + 1) / (n_rows - n_positives + 1)), {})
    if n_positives in (0, n_rows):
        return prior

    with cached(
        examples.repartition(math.ceil(n_rows / _ROWS_PER_TASK))
    ) as training_set:
        forest = RandomForestClassifier(
            numTrees=NUM_TREES, maxDepth=MAX_DEPTH, maxBins=256, seed=0
        )
        trees = forest.fit(
            _assemble_features(training_set, [f"`{name}`" for name in columns])
        ).trees
        roots = [tree._java_obj.rootNode() for tree in trees]
        rules = sorted(
            {rule for root in roots for rule in _extract_rules(root, Rule(), columns)}
        )
        if not rules:
            return prior
        # A rule must reduce the loss by about one example's error to get a nonzero weight.
        lasso = LogisticRegression(
            elasticNetParam=1.0,
            regParam=0.5 / n_rows,
            standardization=False,
            maxIter=60,
            tol=1e-4,
        )
        model = lasso.fit(_assemble_features(training_set, rules))
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _extract_rules(
    node: JavaObject, parent_rule: Rule, columns: Sequence[str]
) -> Iterator[Rule]:
    """Yield the rule for each descendant of ``node``."""
    if node.numDescendants():
        split = node.split()
        for child, is_above in ((node.leftChild(), False), (node.rightChild(), True)):
            condition = Condition(
                columns[split.featureIndex()], is_above, split.threshold()
            )
            yield (rule := parent_rule.narrowed(condition))
            yield from _extract_rules(child, rule, columns)


def _assemble_features(examples: DataFrame, expressions: Sequence[object]) -> DataFrame:
    feature_array = F.expr(
        f"array({', '.join(f'double({expr})' for expr in expressions)})"
    )
    return examples.select("label", array_to_vector(feature_array).alias("features"))


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum of logarithmic depth, since Spark traverses expression trees recursively."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )
