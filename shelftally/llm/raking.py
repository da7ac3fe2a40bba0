"""Iterative proportional fitting (raking) of a table of cells, with equivalent in-memory and Spark implementations.

Each cell has a ``tokens`` count and a value in each key column. Its scale is multiplied by one factor per key value,
and its sampling probability is that scale, capped at 1.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, try_divide, when

from shelftally.llm.joins import attach, scratch_tables
from shelftally.sources.files import staged

_MAX_SWEEPS = 300
_RELAXED_SWEEPS = 30
_CONVERGENCE_TOLERANCE = 1e-9
_MAX_SCALE = 1e90

# Stop early if more than _STALL_RATIO of the gap remains after _PATIENCE further sweeps.
_PATIENCE = 5
_STALL_RATIO = 0.99


class Raker(ABC):
    """Fits cell scales, given the token ``budget`` and each key value's ``supply`` and target ``weight``."""

    budget: float

    def fit(self, keys: Collection[str]) -> None:
        """Sweep over the keys until the marginals converge to their targets or stop improving."""
        gaps = []
        while len(gaps) < _MAX_SWEEPS:
            self.sweep(keys)
            gaps.append(gap := self.gap(keys))
            if (
                gap <= _CONVERGENCE_TOLERANCE * self.budget
                or len(gaps) > _PATIENCE
                and gap > _STALL_RATIO * gaps[-1 - _PATIENCE]
            ):
                break

    def compromise(self, keys: Collection[str]) -> None:
        """Reset the scales and refit with damped updates. Earlier factors decay, so conflicting ones do not diverge."""
        for iteration in range(_RELAXED_SWEEPS):
            self.sweep(keys, step=0.5, memory=0.9 if iteration else 0.0)

    @abstractmethod
    def sweep(
        self, keys: Collection[str], step: float = 1.0, memory: float = 1.0
    ) -> None:
        """Raise the scales to the power ``memory``, then apply each key's correction factor to the power ``step``."""

    @abstractmethod
    def gap(self, keys: Collection[str]) -> float:
        """Return the misallocated tokens of the worst key, summed over its values so that small errors accumulate."""

    @abstractmethod
    def probabilities(self) -> DataFrame:
        """Return each ``cell`` with its ``probability``, after a final global rescaling to meet the budget exactly."""


class LocalRaker(Raker):
    """NumPy implementation, for cell tables that are known to fit in driver memory."""

    def __init__(
        self, cells: DataFrame, margins: Mapping[str, DataFrame], budget: float
    ):
        cell_table = cells.select("cell", "tokens", *margins).toArrow().sort_by("cell")
        self.budget = budget
        self._spark = cells.sparkSession
        self._cells = cell_table["cell"]
        self._tokens = cell_table["tokens"].to_numpy()
        self._scale = np.ones(len(cell_table))
        self._places = {}
        self._goals = {}
        for key, margin in margins.items():
            margin_table = margin.toArrow().sort_by(key)
            self._places[key] = pc.index_in(
                cell_table[key], margin_table[key]
            ).to_numpy()
            self._goals[key] = _allocate_tokens(
                margin_table["weight"].to_numpy(),
                margin_table["supply"].to_numpy(),
                budget,
            )

    def sweep(
        self, keys: Collection[str], step: float = 1.0, memory: float = 1.0
    ) -> None:
        self._scale **= memory
        for key in keys:
            expected = self._expected(key)
            factors = (
                np.divide(
                    self._goals[key],
                    expected,
                    out=np.ones(len(expected)),
                    where=expected > 0,
                )
                ** step
            )
            self._scale = np.minimum(
                self._scale * factors[self._places[key]], _MAX_SCALE
            )

    def gap(self, keys: Collection[str]) -> float:
        return max(
            (np.abs(self._goals[key] - self._expected(key)).sum() / 2 for key in keys),
            default=0.0,
        )

    def probabilities(self) -> DataFrame:
        allocation = _allocate_tokens(
            self._tokens * self._scale, self._tokens, self.budget
        )
        probability = np.divide(
            allocation,
            self._tokens,
            out=np.minimum(self._scale, 1),
            where=self._tokens > 0,
        )
        return self._spark.createDataFrame(
            pa.table({"cell": self._cells, "probability": probability})
        )

    def _expected(self, key: str) -> np.ndarray:
        return np.bincount(self._places[key], self._tokens * np.minimum(self._scale, 1))


class SparkRaker(Raker):
    """Distributed implementation. Only the latest sweep's staged table is retained, until ``exit_stack`` is closed."""

    def __init__(
        self,
        cells: DataFrame,
        margins: Mapping[str, DataFrame],
        budget: float,
        exit_stack: ExitStack,
    ):
        self.budget, self._latest = budget, exit_stack
        self._goals = {
            key: with_token_allocation(margin, budget)
            for key, margin in margins.items()
        }
        self._scaled = cells.select("cell", "tokens", *margins, lit(1.0).alias("scale"))

    def sweep(
        self, keys: Collection[str], step: float = 1.0, memory: float = 1.0
    ) -> None:
        factor = (
            when(col("now") > 0, (col("wanted") / col("now")) ** step)
            .otherwise(1.0)
            .alias("factor")
        )
        scale = least(col("scale") * col("factor"), lit(_MAX_SCALE))
        self._scaled = self._scaled.withColumn("scale", col("scale") ** memory)
        with self._latest.pop_all(), scratch_tables() as materialize:
            for key in keys:
                factors = materialize(self._expected(key).select(key, factor))
                self._scaled = (
                    attach(self._scaled, factors, key)
                    .withColumn("scale", scale)
                    .drop("factor")
                )
            self._scaled = self._latest.enter_context(staged(self._scaled))

    def gap(self, keys: Collection[str]) -> float:
        misallocated = F.sum(F.abs(col("wanted") - col("now"))) / 2
        return max(
            (self._expected(key).agg(misallocated).first()[0] for key in keys),
            default=0.0,
        )

    def probabilities(self) -> DataFrame:
        weighted = self._scaled.withColumns(
            {"supply": col("tokens"), "weight": col("tokens") * col("scale")}
        )
        probability = coalesce(try_divide("wanted", "tokens"), _capped_scale()).alias(
            "probability"
        )
        return with_token_allocation(weighted, self.budget).select("cell", probability)

    def _expected(self, key: str) -> DataFrame:
        expected = F.sum(col("tokens") * _capped_scale()).alias("now")
        return self._scaled.groupBy(key).agg(expected).join(self._goals[key], key)


def with_token_allocation(margin: DataFrame, budget: float) -> DataFrame:
    """Add ``wanted``: the budget split by ``weight`` and capped at ``supply``, with any excess redistributed."""
    supply = col("supply")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level > supply
        capped_tokens, uncapped_weight = margin.agg(
            F.sum(when(is_capped, supply)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget - (capped_tokens or 0)) / uncapped_weight)
            <= level
        ):
            return margin.withColumn("wanted", least(supply, weight * level))
        level = next_level


def _allocate_tokens(
    weights: np.ndarray, supply: np.ndarray, budget: float
) -> np.ndarray:
    """In-memory equivalent of ``with_token_allocation``."""
    allocation = np.zeros(len(supply))
    is_active = weights > 0
    while is_active.any():
        allocation[is_active] = (
            max(budget - allocation[~is_active].sum(), 0)
            * weights[is_active]
            / weights[is_active].sum()
        )
        if not (exceeds_supply := allocation > supply).any():
            break
        allocation[exceeds_supply], is_active = (
            supply[exceeds_supply],
            is_active & ~exceeds_supply,
        )
    return allocation


def _capped_scale() -> Column:
    return least("scale", lit(1.0))
