"""Factorization machines, trained in Spark by iterative parameter mixing. Rank 0 gives a linear model.

Examples are hash-partitioned into shards of bounded size. In each epoch, every shard updates the current model with
AdaGrad and the results are averaged, weighting each parameter by the squared gradients the shard accumulated for it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, size, xxhash64

from shelftally.llm.tasks import sizes_to_offsets, map_groups, concat_ranges

FEATURE_SCHEMA = "features array<int>, amounts array<float>"

_ENTRIES_PER_SHARD = 1_500_000
_EPSILON = 1e-12


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` has the distinct ``features`` and their ``amounts`` at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    amounts: np.ndarray

    @classmethod
    def counted(
        cls, rows: np.ndarray, features: np.ndarray, row_count: int
    ) -> "SparseRows":
        """Count the occurrences of each feature in each row. Feature indices must be below 2**31."""
        packed_keys, counts = np.unique(
            rows << 31 | features.astype(np.int64), return_counts=True
        )
        offsets = packed_keys.searchsorted(np.arange(row_count + 1) << 31)
        return cls(
            offsets,
            (packed_keys & (1 << 31) - 1).astype(np.int32),
            counts.astype(np.float32),
        )

    @classmethod
    def of_sets(cls, feature_lists: pa.ListArray) -> "SparseRows":
        """Build binary rows, in which each listed feature has the value 1."""
        features = feature_lists.flatten().to_numpy()
        return cls(
            sizes_to_offsets(feature_lists.value_lengths().to_numpy()),
            features,
            np.ones(len(features), np.float32),
        )

    @property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        entry_indices = concat_ranges(self.bounds[rows], sizes)
        return SparseRows(
            sizes_to_offsets(sizes),
            self.features[entry_indices],
            self.amounts[entry_indices],
        )

    def to_arrow(self) -> list[pa.Array]:
        """Convert to Arrow arrays matching ``FEATURE_SCHEMA``."""
        offsets = self.bounds.astype(np.int32)
        return [
            pa.ListArray.from_arrays(offsets, values)
            for values in (self.features, self.amounts)
        ]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Penalties are per example; ``l1`` drives uninformative parameters to exactly 0.

    Each step masks a ``dropout`` fraction of the features, so that features which usually co-occur also learn to be
    predictive on their own. Half of the examples are left unmasked, to match the inputs seen at inference time.
    """

    rank: int = 0
    passes: int = 3
    steps_per_pass: int = 120
    batch_size: int = 128
    rate: float = 0.5
    factor_rate: float = 0.1
    l1: float = 0.0
    factor_l2: float = 0.0
    dropout: float = 0.0


@dataclass(frozen=True)
class FactorizationMachine:
    """Column ``j`` of ``parameters`` holds feature ``j``'s weight, then its factors. The last column holds the bias."""

    parameters: np.ndarray

    def probabilities(self, examples: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(examples)[0]

    def gradient(self, examples: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean logistic loss."""
        probabilities, rows, terms, sums = self._forward(examples)
        errors = (probabilities - labels) / len(labels)
        partials = sums[:, rows] - terms
        partials[0] = 1
        gradient = _sum_by_group(
            examples.features,
            partials * (errors[rows] * examples.amounts),
            self.parameters.shape[1],
        )
        gradient[0, -1] = errors.sum()
        return gradient

    def _forward(self, examples: SparseRows) -> tuple[np.ndarray, ...]:
        """Run the forward pass in linear time: pairwise terms are (square of sum - sum of squares) / 2 (Rendle)."""
        rows = examples.rows
        num_rows = len(examples.bounds) - 1
        terms = self.parameters.take(examples.features, axis=1) * examples.amounts
        sums = _sum_by_group(rows, terms, num_rows)
        interactions = (sums[1:] ** 2).sum(axis=0) - np.bincount(
            rows, (terms[1:] ** 2).sum(axis=0), num_rows
        )
        logits = self.parameters[0, -1] + sums[0] + interactions / 2
        return (1 + np.tanh(logits / 2)) / 2, rows, terms, sums


def fit(
    examples: DataFrame, feature_count: int, bias: float, training: TrainingConfig
) -> FactorizationMachine:
    """Train on a materialized, bounded table with the ``FEATURE_SCHEMA`` columns and a ``label`` from 0 to 1.

    Training starts from the given bias; without examples, the initial model is returned. The result doesn't depend on
    row order or partitioning. Examples are sharded by a hash of all columns, so those with few features need an extra
    distinguishing column. Otherwise identical rows land together and each shard sees different feature patterns.
    """
    parameters = np.random.default_rng(0).normal(
        0, 0.01, (1 + training.rank, feature_count + 1)
    )
    parameters[0, :-1], parameters[0, -1] = 0, bias
    model = FactorizationMachine(parameters)
    num_entries = examples.agg(F.sum(size("features") + 1)).first()[0]
    if num_entries:
        hashed_df = examples.withColumn("place", xxhash64(*examples.columns))
        sharded_df = hashed_df.withColumn(
            "shard", pmod("place", lit(num_entries // _ENTRIES_PER_SHARD + 1))
        )
        accumulator = np.zeros_like(parameters)
        for epoch in range(training.passes):
            model, accumulator = _run_parameter_mixing_epoch(
                sharded_df,
                _make_shard_trainer(model, accumulator, training, epoch),
                accumulator,
            )
    return model


def _run_parameter_mixing_epoch(
    sharded_df: DataFrame, train_shard: Callable, accumulator: np.ndarray
) -> tuple[FactorizationMachine, np.ndarray]:
    results = map_groups(
        sharded_df, "shard", train_shard, "parameters binary, evidence binary"
    ).collect()
    weighted_sum = np.zeros_like(accumulator)
    total_weights = np.zeros_like(accumulator)
    for result in results:
        parameters, mixing_weights = (
            np.frombuffer(raw, np.float32).reshape(accumulator.shape).astype(float)
            for raw in result
        )
        weighted_sum += parameters * (mixing_weights + _EPSILON)
        total_weights += mixing_weights + _EPSILON
    return FactorizationMachine(
        weighted_sum / total_weights
    ), accumulator + total_weights / len(results)


def _make_shard_trainer(
    start: FactorizationMachine,
    accumulator: np.ndarray,
    training: TrainingConfig,
    seed: int,
) -> Callable:
    def train_shard(shard: pa.Table) -> list[list[bytes]]:
        shard = shard.sort_by("place")
        features = shard["features"].combine_chunks()
        amounts = shard["amounts"].combine_chunks()
        offsets = sizes_to_offsets(features.value_lengths().to_numpy())
        examples = SparseRows(
            offsets, features.flatten().to_numpy(), amounts.flatten().to_numpy()
        )
        model, updated_accumulator = _run_adagrad(
            start, accumulator, examples, shard["label"].to_numpy(), training, seed
        )
        return [
            [values.astype(np.float32).tobytes()]
            for values in (model.parameters, updated_accumulator - accumulator)
        ]

    return train_shard


def _run_adagrad(
    start: FactorizationMachine,
    initial_accumulator: np.ndarray,
    examples: SparseRows,
    labels: np.ndarray,
    training: TrainingConfig,
    seed: int,
) -> tuple[FactorizationMachine, np.ndarray]:
    """Run proximal AdaGrad on one shard. ``initial_accumulator`` is the sum of the squared gradients so far."""
    parameters = start.parameters.copy()
    accumulator = initial_accumulator.copy()
    learning_rates = np.array([training.rate, *[training.factor_rate] * training.rank])[
        :, None
    ]
    batch_size = min(training.batch_size, len(labels))
    rng = np.random.default_rng(seed)
    shuffled_indices = rng.permutation(len(labels))
    for batch_indices in np.resize(
        shuffled_indices,
        (max(training.steps_per_pass, -(-len(labels) // batch_size)), batch_size),
    ):
        batch = examples.take(batch_indices)
        if training.dropout:
            dropout_rates = rng.choice([0, 2 * training.dropout], batch_size)[
                batch.rows
            ]
            batch = batch._replace(
                amounts=batch.amounts
                * (rng.random(len(dropout_rates)) >= dropout_rates)
            )
        gradient = FactorizationMachine(parameters).gradient(
            batch, labels[batch_indices]
        )
        gradient[1:] += training.factor_l2 * parameters[1:]
        accumulator += gradient**2
        # The smoothing term keeps a single small gradient from moving a rare feature by a full step.
        step_sizes = learning_rates / (np.sqrt(accumulator) + 0.25 / batch_size)
        parameters -= step_sizes * gradient
        if training.l1:
            parameters -= np.clip(
                parameters, -step_sizes * training.l1, step_sizes * training.l1
            )
    return FactorizationMachine(parameters), accumulator


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    return np.array([np.bincount(group_ids, row, count) for row in values], dtype=float)
