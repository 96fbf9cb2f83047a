"""The nodes of grown trees as arrays, and what a trial's limits make of them."""

from __future__ import annotations

import uuid
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from settlecast.operators import forest as fr


class Trees(NamedTuple):
    """The nodes of some trees, tree after tree in depth-first order."""
    root: np.ndarray        # positions of the trees' first nodes
    left: np.ndarray        # positions of the children, -1 for a leaf
    right: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, forest) -> "Trees":
        """Read from the model's own files, in a new folder beside the checkpoints."""
        spark = SparkSession.active()
        folder = f"{spark.sparkContext.getCheckpointDir()}/trees-{uuid.uuid4().hex}"
        forest.save(folder)
        nodes = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild", "nodeData.gain")
        nodes = nodes.toPandas().sort_values(["treeID", "id"])
        root = np.flatnonzero(nodes.id == 0)
        first = np.repeat(root, np.diff(np.append(root, len(nodes))))
        left, right = (np.where(nodes[c] >= 0, nodes[c] + first, -1) for c in ("leftChild", "rightChild"))
        return cls(root, left, right, nodes.gain.to_numpy())

    def ends(self, max_depth: int, min_gain: float) -> np.ndarray:
        """For each leaf the node where its branch ends under the limits."""
        end = np.arange(len(self.left))
        inner, depth = self.root[self.left[self.root] >= 0], 0
        while len(inner):
            over = (end[inner] != inner) | (depth >= max_depth) | (self.gain[inner] < min_gain)
            for children in (self.left[inner], self.right[inner]):
                end[children] = np.where(over, end[inner], children)
            below = np.concatenate([self.left[inner], self.right[inner]])
            inner, depth = below[self.left[below] >= 0], depth + 1
        return end[self.left < 0]


def trial_values(trees: Trees, stats: pd.DataFrame, mean: float, params: fr.ForestParams, rows: int) -> fr.LeafValues:
    """What each leaf of the shared trees predicts in a trial."""
    leaves = np.flatnonzero(trees.left < 0)
    starts = np.append(np.searchsorted(leaves, trees.root), len(leaves))
    at = starts[stats["tree"].to_numpy(int)] + stats["leaf"].to_numpy(int)
    end = trees.ends(params.max_depth, params.min_split_loss / max(rows, 1))
    sums, counts = (np.bincount(end[at], stats[c].to_numpy(float), minlength=len(trees.left)) for c in ("residual_sum", "rows"))
    values = np.full(len(trees.left), mean)
    reached = counts > 0
    values[reached] = fr.shrink(mean, sums[reached], counts[reached], params.l1_reg, params.l2_reg)
    return fr.LeafValues(values[end], starts)
