"""Export a binary MLlib random forest to NumPy arrays for executor-side scoring and rule extraction."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, get, greatest, lit, try_divide, when

from vacancylens.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class Forest:
    """Flattened nodes of all trees. Values <= the threshold go left. A leaf is its own left and right child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positive_share: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each feature row, averaged over the leaves it reaches."""
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.left[nodes] != nodes).any():
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.positive_share[nodes].mean(axis=1)


def export_forest(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Forest:
    """Save the model and build a ``Forest`` from its node table, where node ids start at 0 in each tree."""
    model_path = f"{create_scratch_folder(spark, 'forest')}/model"
    model.save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    is_leaf = col("leftChild") < 0
    class_counts = col("impurityStats")
    positives = coalesce(get(class_counts, 1), lit(0.0))
    table = nodes.select(
        "treeID",
        "id",
        greatest("split.featureIndex", lit(0)).alias("feature"),
        coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0)).alias(
            "threshold"
        ),
        when(is_leaf, col("id")).otherwise(col("leftChild")).alias("left"),
        when(is_leaf, col("id")).otherwise(col("rightChild")).alias("right"),
        coalesce(try_divide(positives, class_counts[0] + positives), lit(0.5)).alias(
            "positive_share"
        ),
    ).toArrow()
    ordered = table.sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    ).drop_columns("treeID")
    node_ids, feature, threshold, left, right, positive_share = (
        column.to_numpy() for column in ordered.columns
    )
    tree_offsets = np.arange(len(node_ids)) - node_ids
    return Forest(
        np.unique(tree_offsets),
        feature,
        threshold,
        tree_offsets + left,
        tree_offsets + right,
        positive_share,
    )
