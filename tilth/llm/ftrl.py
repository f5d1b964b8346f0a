"""Sparse linear model training using follow-the-regularised-leader with elastic-net penalties.

The update rule is FTRL-Proximal (McMahan et al., 2013). Examples are split into partitions, each
task trains on its partition sequentially, and the optimiser states are averaged after every epoch.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tilth.llm.batches import Batches
from tilth.workspace import checkpoint_rows

# An example pairs distinct feature indices with a function from their weights to the loss gradient.
Example = tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]
ExampleGenerator = Callable[[pa.RecordBatch], Iterator[Example]]

_ROWS_PER_LEARNER, _MOST_LEARNERS = 500, 64


@dataclass(frozen=True)
class Ftrl:
    """An FTRL-Proximal optimiser and its hyperparameters. ``l1`` drives small weights to zero."""

    rate: float
    smoothing: float
    l1: float
    l2: float
    epochs: int

    def weights(self, linear_sum: np.ndarray, squared_sum: np.ndarray) -> np.ndarray:
        """Compute the current weights from the adjusted gradient sum and squared gradient sum."""
        thresholded = np.clip(linear_sum, -self.l1, self.l1) - linear_sum
        return thresholded / (
            (self.smoothing + np.sqrt(squared_sum)) / self.rate + self.l2
        )

    def learn(self, state: np.ndarray, example: Example) -> None:
        """Update both accumulators in ``state`` in place with one example."""
        features, gradient_fn = example
        linear_sum, squared_sum = state.take(features, axis=1)
        weights = self.weights(linear_sum, squared_sum)
        gradient = gradient_fn(weights)
        new_squared_sum = squared_sum + gradient * gradient
        sigma = (np.sqrt(new_squared_sum) - np.sqrt(squared_sum)) / self.rate
        state[0, features] = linear_sum + gradient - sigma * weights
        state[1, features] = new_squared_sum

    def _epoch(
        self, df: DataFrame, generate_examples: ExampleGenerator, state: np.ndarray
    ) -> pa.Table:
        """Run an epoch and return state deltas summed over partitions, at most one row per weight."""
        broadcast_state = df.sparkSession.sparkContext.broadcast(state)

        def train_partition(batches: Batches) -> Batches:
            local_state = broadcast_state.value.copy()
            for batch in batches:
                for example in generate_examples(batch):
                    self.learn(local_state, example)
            linear_delta, squared_delta = (local_state - broadcast_state.value).reshape(
                2, -1
            )
            indices = np.flatnonzero((linear_delta != 0) | (squared_delta != 0))
            yield pa.record_batch(
                {
                    "cell": indices,
                    "pull": linear_delta[indices],
                    "squares": squared_delta[indices],
                }
            )

        deltas = df.mapInArrow(
            train_partition, "cell bigint, pull float, squares float"
        )
        summed_deltas = deltas.groupBy("cell").sum("pull", "squares").toArrow()
        broadcast_state.unpersist()
        return summed_deltas

    def fit(
        self, df: DataFrame, generate_examples: ExampleGenerator, shape: tuple[int, ...]
    ) -> np.ndarray:
        """Fit and return weights with one row per feature, all zero if there are no examples.

        Rows are partitioned and ordered by a content hash, so the weights do not depend on the
        input partitioning.
        """
        df = checkpoint_rows(df)
        n_partitions = min(max(df.count() // _ROWS_PER_LEARNER, 1), _MOST_LEARNERS)
        row_hash = xxhash64(lit("turn"), *df.columns)
        partitioned = df.repartitionById(
            n_partitions, pmod(row_hash, lit(n_partitions)).cast("int")
        )
        shuffled = checkpoint_rows(partitioned.sortWithinPartitions(row_hash))
        state = np.zeros((2, *shape), np.float32)
        for _ in range(self.epochs):
            indices, *deltas = map(
                np.asarray, self._epoch(shuffled, generate_examples, state).columns
            )
            state.reshape(2, -1)[:, indices] += np.array(deltas) / n_partitions
        return self.weights(*state)
