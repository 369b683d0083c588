"""A shallow, interpretable classification tree over categorical attributes.

Each split tests one attribute for equality with one label, and is chosen by the decrease in Gini impurity
(Breiman et al., 1984). Each tree level takes one aggregation over the counts per label combination.
Only each node's best split is collected to the driver, so attributes may have any cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
)

from gradeloom.operators.joins import join_lookup
from gradeloom.sources.local import create_local_df

_ROOT = 1


class Split(NamedTuple):
    """A split condition and its impurity decrease, weighted by the node's row count."""

    attribute: str
    label: str | None
    gain: float

    def describe(self, is_match: bool) -> str:
        label = "unknown" if self.label is None else repr(self.label)
        return f"{self.attribute} {'is' if is_match else 'is not'} {label}"


@dataclass
class DecisionTree:
    """Splits keyed by node ID. Node n sends matching rows to its left child, 2n, and the rest to its right, 2n + 1."""

    attributes: Sequence[str]
    splits: dict[int, Split] = field(default_factory=dict)

    def leaf(self, node: int = _ROOT) -> Column:
        """Build an expression that assigns each row its leaf node ID."""
        if node not in self.splits:
            return lit(node)
        attribute, label, _ = self.splits[node]
        return when(col(attribute).eqNullSafe(label), self.leaf(2 * node)).otherwise(
            self.leaf(2 * node + 1)
        )

    def rules(self, node: int = _ROOT, path: Sequence[str] = ()) -> dict[int, str]:
        """Return each leaf's decision rule as text, in depth-first order."""
        if node not in self.splits:
            return {node: " and ".join(path) or "everyone"}
        left_condition, right_condition = (
            self.splits[node].describe(is_match) for is_match in (True, False)
        )
        return self.rules(2 * node, [*path, left_condition]) | self.rules(
            2 * node + 1, [*path, right_condition]
        )

    def importances(self) -> dict[str, float]:
        """Return each attribute's share of the total impurity decrease, in descending order."""
        total_gain = sum(split.gain for split in self.splits.values())
        importances = dict.fromkeys(self.attributes, 0.0)
        for split in self.splits.values():
            importances[split.attribute] += split.gain / total_gain
        return dict(sorted(importances.items(), key=lambda item: -item[1]))


def grow_tree(
    cells: DataFrame,
    attributes: Sequence[str],
    target: str,
    depth: int = 3,
    min_leaf_share: float = 0.01,
) -> DecisionTree:
    """Fit a tree on ``cells``, which must have string attributes, a non-null ``target`` and a ``count`` column."""
    min_leaf_size = max(1, min_leaf_share * (cells.agg(F.sum("count")).first()[0] or 0))
    tree = DecisionTree(attributes)
    for level in range(depth):
        frontier_cells = cells.withColumn("node", tree.leaf()).filter(
            col("node") >= 2**level
        )
        best_splits = _find_best_splits(
            frontier_cells, attributes, target, min_leaf_size
        ).collect()
        if not best_splits:
            break
        tree.splits |= {
            row.node: Split(row.attribute, row.label, row.gain) for row in best_splits
        }
    return tree


def _find_best_splits(
    cells: DataFrame, attributes: Sequence[str], target: str, min_leaf_size: float
) -> DataFrame:
    """Return the split with the largest impurity decrease for each node that has one.

    With class counts c, a set of n rows has the impurity n - sum(c * c) / n. The right child's counts
    are the parent's minus the left child's, so only the left (matching) side needs to be aggregated.
    """
    left_count = col("yes")
    class_count = col("in_class")
    class_stats = (
        cells.groupBy("node", target)
        .agg(F.sum("count").cast("double").alias("in_class"))
        .groupBy("node")
        .agg(
            F.sum(class_count).alias("n"),
            F.sum(class_count * class_count).alias("squares"),
            inline(collect_list(struct(target, class_count))),
        )
    )
    candidate_splits = array(
        *(
            struct(lit(name).alias("attribute"), col(name).alias("label"))
            for name in attributes
        )
    )
    split_counts = (
        cells.select("node", target, "count", inline(candidate_splits))
        .groupBy("node", target, "attribute", "label")
        .agg(F.sum("count").cast("double").alias("yes"))
    )
    n = col("n")
    sum_sq = col("squares")
    n_left = F.sum(left_count)
    sum_sq_left = F.sum(left_count * left_count)
    sum_sq_right = sum_sq - 2 * F.sum(left_count * class_count) + sum_sq_left
    gain = when(
        least(n_left, n - n_left) >= min_leaf_size,
        sum_sq_left / n_left + sum_sq_right / (n - n_left) - sum_sq / n,
    )
    return (
        join_lookup(split_counts, class_stats, ["node", target])
        .groupBy("node", "n", "squares", "attribute", "label")
        .agg(gain.alias("gain"))
        .filter(col("gain") > 1e-9 * n)
        .groupBy("node")
        .agg(F.max(struct("gain", "attribute", "label")).alias("best"))
        .select("node", "best.*")
    )


def explain_tree(tree: DecisionTree, cells: DataFrame, target: str) -> DataFrame:
    """Return a tree's decision rules and feature importances in one DataFrame.

    Each ``rule`` row is a leaf, with its size, its majority class and that class's ``share``.
    Each ``attribute`` row gives an attribute's ``importance``, with its rank in ``item_no``.
    """
    spark = cells.sparkSession
    rule_rows = [
        ("rule", number, text, node)
        for number, (node, text) in enumerate(tree.rules().items(), start=1)
    ]
    importance_rows = [
        ("attribute", rank, *item)
        for rank, item in enumerate(tree.importances().items(), start=1)
    ]
    leaf_stats = (
        cells.groupBy(tree.leaf().alias("node"), target)
        .agg(F.sum("count").alias("n"))
        .groupBy("node")
        .agg(
            F.sum("n").alias("n_results"),
            min_by(target, struct(-col("n"), target)).alias(target),
            (F.max("n") / F.sum("n")).alias("share"),
        )
    )
    base_schema = "part string, item_no int, description string"
    rules_df = (
        create_local_df(spark, rule_rows, f"{base_schema}, node int")
        .join(leaf_stats, "node")
        .drop("node")
    )
    return rules_df.unionByName(
        create_local_df(spark, importance_rows, f"{base_schema}, importance double"),
        allowMissingColumns=True,
    )
