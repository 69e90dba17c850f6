"""Random forest training configuration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from paceline.models.design import row_hash
from paceline.models.forest import MAX_NODES


@dataclass(frozen=True)
class ForestSpec:
    """Random forest hyperparameters.

    Each tree is trained on a bootstrap sample and can split any feature at a bin boundary.
    `shard_rows` is the approximate maximum number of training rows a task holds at a time.
    """

    trees: int = 500
    depth: int = 6
    bins: int = 16
    seed: int = 42
    shard_rows: int = 100_000

    def __post_init__(self):
        if (
            min(self.trees, self.depth, self.shard_rows) < 1
            or not 2 <= self.bins <= 256
        ):
            raise ValueError("A forest needs a tree, a level, and from 2 to 256 bins")
        if self.trees * 2 ** (self.depth + 1) > MAX_NODES:
            raise ValueError(f"A forest this large could exceed {MAX_NODES:,} nodes")

    @property
    def edge_shares(self) -> np.ndarray:
        """The quantile levels of the bin edges."""
        return np.arange(1, self.bins) / self.bins

    def bootstrap_hash(self) -> Column:
        """Return the row hash that determines which bootstrap samples include each row."""
        return row_hash("bootstrap", self.seed).alias("row_hash")


DEFAULT_SPEC = ForestSpec()
