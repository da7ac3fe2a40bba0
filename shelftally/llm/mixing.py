"""Sample a corpus so that its tokens match target source, language and topic distributions simultaneously.

Token counts are aggregated per cell, a combination of one value from each dimension. Iterative proportional fitting
(raking) adjusts one factor per value until the marginals match every target. A cell's sampling probability is the
product of its factors, capped at 1. The probabilities are joined to the rows, and a document is kept if its hash
is below its cell's probability.

Targets can conflict, for example when every source has a single language. In that case the token budget stays fixed
and tempered targets are relaxed. An explicit target that can't be met raises an error.

Null is treated as a regular value. A document without tokens has zero weight and is sampled with its cell's
probability. A document equidistant from two topics is assigned the first. Duplicate rows have the same hash, so they
are kept or dropped together. Extra columns are ignored, and empty input produces empty output.
"""

import warnings
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    try_divide,
    when,
)

from shelftally.llm.columns import (
    wrap_rows,
    array_literal,
    deterministic_uniform,
    index_in_list,
    value_key,
)
from shelftally.llm.joins import attach
from shelftally.llm.raking import LocalRaker, SparkRaker, with_token_allocation
from shelftally.llm.topics import TopicModel
from shelftally.operators.frames import union_by_name
from shelftally.sources.files import saved

# Maximum number of cells to rake in memory. Larger tables run the same algorithm in Spark.
MOST_LOCAL_CELLS = 1_000_000

_TOLERANCE = 1e-4


class UnmetTargetError(ValueError):
    """Raised when the corpus can't satisfy an explicit target."""


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to the observed shares raised to ``power``: 1 preserves them, 0 makes them uniform.

    Every value gets its own share. A value with too few tokens to fill its share contributes all of them.
    """

    power: float


Target = TemperedTarget | Mapping[str | None, float]


@dataclass(frozen=True)
class Calibration:
    """Per-cell sampling probabilities for a token ``budget``, and the dimensions whose targets remain ``unmet``."""

    targets: Mapping[str, Target]
    budget: float
    cells: DataFrame
    probabilities: DataFrame
    unmet: list[str]

    @property
    def converged(self) -> bool:
        """Whether all targets are met."""
        return not self.unmet

    def probability(self) -> Column:
        """Return a row's sampling probability, or null if its cell wasn't fitted. Requires a column per dimension."""
        cell_key = _cell([col(name).outer() for name in self.targets])
        return (
            self.probabilities.filter(col("cell") == cell_key)
            .select(F.max("probability"))
            .scalar()
        )

    def with_probability(self, rows: DataFrame) -> DataFrame:
        """Add or replace the ``probability`` column, using a join that tolerates skew towards a single cell."""
        keyed = wrap_rows(rows, cell=_cell([col(name) for name in self.targets]))
        row = col("row").withField("probability", col("probability"))
        return (
            attach(keyed, self.probabilities, "cell", "left")
            .select(row.alias("row"))
            .select("row.*")
        )

    def shares(self) -> DataFrame:
        """Return the ``target`` and ``achieved`` share of the budget for each ``dimension`` and ``value``."""
        fitted = self.cells.join(self.probabilities, "cell")

        def compute_dimension_shares(name: str, key: str) -> DataFrame:
            allocation = with_token_allocation(
                _compute_marginal(self.cells, key, self.targets[name]), self.budget
            )
            achieved = fitted.groupBy(key, f"{key}_text").agg(
                F.sum(col("tokens") * col("probability")).alias("kept")
            )
            shares = (
                try_divide(tokens, lit(self.budget)) for tokens in ("wanted", "kept")
            )
            joined = achieved.join(allocation, key).select(
                lit(name), f"{key}_text", *shares
            )
            return joined.toDF("dimension", "value", "target", "achieved")

        return union_by_name(
            *(
                compute_dimension_shares(name, key)
                for name, key in _keys(self.targets).items()
            )
        )


def calibrate(
    rows: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    shrink: bool = False,
) -> Calibration:
    """Rake the ``tokens`` column to a target distribution per dimension, retaining ``keep_share`` of the tokens.

    A target is either a ``TemperedTarget`` or an explicit mapping of values to weights; omitted values get zero
    weight. If a value has too few tokens for its explicit share, ``UnmetTargetError`` is raised, unless ``shrink``
    allows the budget to be reduced to fit.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("keep_share must lie in (0, 1]")
    keys = _keys(targets)
    cells = saved(_cells(rows, targets))
    marginals = {
        key: _compute_marginal(cells, key, targets[name]) for name, key in keys.items()
    }
    explicit_keys = {
        name: key
        for name, key in keys.items()
        if not isinstance(targets[name], TemperedTarget)
    }
    num_cells, total_tokens = cells.agg(
        count("*"), coalesce(F.sum("tokens"), lit(0.0))
    ).first()
    budget = keep_share * total_tokens
    for name, key in explicit_keys.items():
        max_budget = _max_feasible_budget(marginals[key])
        if max_budget < (1 - _TOLERANCE) * budget and not shrink:
            raise UnmetTargetError(
                f"the target for {name} lets only {max_budget / total_tokens:.2%} of the tokens be kept"
            )
        budget = min(budget, max_budget)

    with ExitStack() as exit_stack:
        fits_in_memory = num_cells <= MOST_LOCAL_CELLS
        raker = (
            LocalRaker(cells, marginals, budget)
            if fits_in_memory
            else SparkRaker(cells, marginals, budget, exit_stack)
        )
        raker.fit(marginals)
        unmet = []
        if raker.gap(marginals) > _TOLERANCE * budget:
            raker.compromise(marginals)
            raker.fit(explicit_keys.values())
            unmet = [
                name
                for name, key in keys.items()
                if raker.gap([key]) > _TOLERANCE * budget
            ]
        return Calibration(targets, budget, cells, saved(raker.probabilities()), unmet)


def compute_mixing_decisions(
    docs: DataFrame,
    topics: TopicModel,
    targets: Mapping[str, Target],
    keep_share: float,
    seed: int = 0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``topic``, ``tokens``, ``probability`` and ``kept`` for every row.

    ``targets`` may include ``source``, ``lang`` and ``topic``. Tempered targets that had to be relaxed are listed
    in a warning; run ``calibrate`` on the result to measure the deviation.

    If a ``tokenizer`` path is given, shares are computed from the same token ids that get packed. Otherwise word
    counts approximate token counts, which is cheaper but overrepresents languages with many tokens per word.
    """
    features = _with_mixing_features(docs, topics, seed, tokenizer)
    rows = saved(
        features.select("row.doc_id", "source", "lang", "topic", "tokens", "lot")
    )
    return _with_sampling_decision(rows, targets, keep_share).drop("lot")


def mix_documents(
    docs: DataFrame,
    topics: TopicModel,
    targets: Mapping[str, Target],
    keep_share: float,
    seed: int = 0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Return the rows that ``compute_mixing_decisions`` marks as kept."""
    return (
        _with_sampling_decision(
            _with_mixing_features(docs, topics, seed, tokenizer), targets, keep_share
        )
        .filter("kept")
        .select("row.*")
    )


def _with_mixing_features(
    docs: DataFrame, topics: TopicModel, seed: int, tokenizer: str | None
) -> DataFrame:
    rows = wrap_rows(
        docs,
        source=col("source"),
        lang=col("lang"),
        text=col("text"),
        lot=deterministic_uniform(seed, "doc_id", "text"),
    )
    return topics.assign(rows, tokenizer).drop("text")


def _with_sampling_decision(
    rows: DataFrame, targets: Mapping[str, Target], keep_share: float
) -> DataFrame:
    calibration = calibrate(rows, targets, keep_share)
    if unmet_explicit := [
        name
        for name in calibration.unmet
        if not isinstance(targets[name], TemperedTarget)
    ]:
        raise UnmetTargetError(
            f"the corpus can't meet the target for {', '.join(unmet_explicit)} beside the other stated ones"
        )
    if calibration.unmet:
        warnings.warn(
            f"the targets for {', '.join(calibration.unmet)} conflict and were relaxed",
            stacklevel=3,
        )
    return calibration.with_probability(rows).withColumn(
        "kept", col("lot") < col("probability")
    )


def _keys(targets: Mapping[str, Target]) -> dict[str, str]:
    """Map each dimension to its key column in the cells table."""
    return {name: f"value{index}" for index, name in enumerate(targets)}


def _cell(values: Sequence[Column]) -> Column:
    return concat(lit(b""), *map(value_key, values))


def _cells(rows: DataFrame, targets: Mapping[str, Target]) -> DataFrame:
    """Aggregate ``tokens`` per ``cell``, with the key, text and explicit target share (if any) of each value."""
    keys = _keys(targets)
    group_columns = (col(name).cast("string").alias(key) for name, key in keys.items())
    token_totals = rows.groupBy(*group_columns).agg(
        F.sum(greatest("tokens", lit(0))).cast("double").alias("tokens")
    )
    columns = {"cell": _cell([col(key) for key in keys.values()])}
    for key, target in zip(keys.values(), targets.values()):
        columns |= {key: value_key(col(key)), f"{key}_text": col(key)}
        if not isinstance(target, TemperedTarget):
            value_index = index_in_list(
                col(key), [None if value is None else str(value) for value in target]
            )
            columns[f"{key}_share"] = array_literal(
                _normalize_weights(target).tolist(), "array<double>"
            )[value_index]
    return token_totals.withColumns(columns)


def _normalize_weights(weights: Mapping[str | None, float]) -> np.ndarray:
    shares = np.array([*weights.values(), 0], float)
    if not (shares >= 0).all() or not shares.any():
        raise ValueError("target weights must not be negative, and not all 0")
    return shares / shares.sum()


def _compute_marginal(cells: DataFrame, key: str, target: Target) -> DataFrame:
    """Return the available tokens (``supply``) and target ``weight`` for each value of a dimension."""
    supply = F.sum("tokens")
    weight = (
        supply**target.power
        if isinstance(target, TemperedTarget)
        else F.max(f"{key}_share")
    )
    return cells.groupBy(key).agg(
        supply.alias("supply"), when(supply > 0, weight).otherwise(0.0).alias("weight")
    )


def _max_feasible_budget(marginal: DataFrame) -> float:
    """Return the largest token budget at which every value present in the corpus can fill its explicit share."""
    budget = F.sum("weight") * F.min(col("supply") / col("weight"))
    return marginal.filter(col("weight") > 0).agg(budget).first()[0] or 0.0
