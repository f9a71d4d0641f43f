"""Flat-array representation of a fitted random forest, for scoring batches one tree at a time.

Spark ML evaluates all trees for one row before moving to the next. Scoring tree by tree improves cache
locality: a single deep tree fits in the CPU cache, but the whole forest does not.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf, struct

from tickloom.sources.scratch import temporary_folder


@dataclass(frozen=True, eq=False)
class FlatTrees:
    """Concatenated nodes of all trees. Leaves point to themselves, so traversal can run to a fixed depth."""

    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    class_shares: np.ndarray

    @classmethod
    def of(
        cls, spark: SparkSession, forest: RandomForestClassificationModel
    ) -> "FlatTrees":
        """Flatten `forest` by saving it and reading it back, the only way Spark ML exposes its nodes to Python.

        The number of nodes collected is bounded by the tree count and depth.
        """
        with temporary_folder(spark, "trees") as folder:
            forest.write().session(spark).save(f"{folder}/forest")
            nodes_df = spark.read.parquet(f"{folder}/forest/data").select(
                "treeID", "nodeData.*"
            )
            table = nodes_df.selectExpr(
                "treeID",
                "id",
                "greatest(split.featureIndex, 0L) AS feature",
                "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
                "IF(leftChild < 0, 0, leftChild - id) AS to_left",
                "IF(rightChild < 0, 0, rightChild - id) AS to_right",
                "impurityStats[0] AS n_down",
                "impurityStats[1] AS n_up",
            ).toArrow()
        nodes = table.sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        ).to_pandas()
        class_counts = np.column_stack([nodes.n_down, nodes.n_up])
        return cls(
            depth=forest.getMaxDepth(),
            roots=np.flatnonzero(nodes.id == 0),
            feature=nodes.feature.to_numpy(),
            threshold=nodes.threshold.to_numpy(),
            children=np.column_stack([nodes.to_left, nodes.to_right])
            + np.arange(len(nodes))[:, None],
            # A tree with an empty bootstrap sample contributes no vote.
            class_shares=class_counts
            / class_counts.sum(axis=1, keepdims=True).clip(min=1),
        )

    def probability(self, features: Sequence[str]) -> Column:
        """Return the mean positive-class probability across trees, summed in Spark ML's order to match it exactly."""

        @pandas_udf("double")
        def predict_probability(batch: pd.DataFrame) -> pd.Series:
            votes = self._votes(batch.to_numpy(float))
            return pd.Series(votes[:, 1] / votes.sum(axis=1))

        return predict_probability(struct(*features))

    def _votes(self, inputs: np.ndarray) -> np.ndarray:
        if np.isnan(inputs).any():
            raise ValueError("rows to score must have all features")
        values = inputs.ravel()
        row_offsets = np.arange(len(inputs)) * inputs.shape[1]
        votes = np.zeros((len(inputs), 2))
        for root in self.roots:
            node_indices = np.full(len(inputs), root)
            for _ in range(self.depth):
                goes_right = (
                    values[row_offsets + self.feature[node_indices]]
                    > self.threshold[node_indices]
                )
                node_indices = self.children.take(
                    node_indices + node_indices + goes_right
                )
            votes += self.class_shares.take(node_indices, axis=0)
        return votes
