"""Price segments: k-means over standardised price and stock, for the whole shop or for every category at once.

A fit is a few passes over the products, however many starts or categories it has:

1. Find each group's means and deviations.
2. Count the products in each cell of a grid. The grid coarsens away from the mean, so a group has some
   thousands of cells whether it has a million products or a billion.
3. Try all random starts on the cells, one task per group, and improve on the best.
4. Run Lloyd's steps over all products from there until the centres settle, usually at once.

A model has one row per group, with the mean and deviation of both features and its ``centres``: the unscaled
``price`` and ``stock_quantity`` of each ``price_segment``, cheapest first.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asinh,
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    from_json,
    lit,
    sort_array,
    stddev_pop,
    struct,
    to_json,
    try_divide,
    when,
    zip_with,
)

from shelftally.functions import kmeans
from shelftally.functions.labels import PRICE_BANDS, SEGMENT_NAMES, price_band
from shelftally.operators.frames import cached, held, join_skewed_lookup
from shelftally.sources.files import saved

FEATURES = ("price", "stock_quantity")
NUM_STARTS = 10
SEED = 42
MAX_ITERATIONS = 300
# Centres have settled once their squared moves, in standardised units, sum to no more than this.
TOLERANCE = 1e-4

_CELL_WIDTH = 0.05
_POINTS_PER_TASK = 50_000
_STDDEV_COLUMNS = [f"{feature}_deviation" for feature in FEATURES]
_SCALING_COLUMNS = [f"{feature}_mean" for feature in FEATURES] + _STDDEV_COLUMNS
_CENTROIDS_SCHEMA = "array<struct<price: double, stock_quantity: double>>"

# One term per feature, each a number or a SQL expression.
_Vector = Sequence[str | float]

# The helper travels with its task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(kmeans)


def members(products: DataFrame) -> DataFrame:
    """The products that can be segmented: those with a price and a stock level."""
    return products.filter((col("price") > 0) & col("stock_quantity").isNotNull())


def fit_segments(products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """A model for each group of ``by``, or one for all products. A group needs three distinct points to get one."""
    points = members(products).select(*by, *FEATURES).dropna()
    keep = saved if by else held
    model = keep(_fit_initial_model(points, by))
    for _ in range(MAX_ITERATIONS):
        model = keep(_run_lloyd_iteration(points, model, by))
        if model.filter(~col("settled")).isEmpty():
            break
    names = lit(list(SEGMENT_NAMES))
    named = zip_with(
        "centres", names, lambda centre, name: centre.withField("price_segment", name)
    )
    return model.select(*by, *_SCALING_COLUMNS, named.alias("centres"))


def label(products: DataFrame, model: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The members with the ``price_segment``, ``centre_price`` and ``centre_stock`` of their nearest centre."""
    centre = col("centres")[_nearest_model_centroid()]
    return _join_group_columns(members(products), model, by).select(
        *products.columns,
        centre["price_segment"].alias("price_segment"),
        centre["price"].alias("centre_price"),
        centre["stock_quantity"].alias("centre_stock"),
    )


def _aggregate_segments(
    sold: DataFrame, model: DataFrame, by: Sequence[str]
) -> DataFrame:
    segments = label(sold, model, by).groupBy(*by, "price_segment")
    return segments.agg(
        count("*").alias("members"),
        count("name").alias("product_count"),
        avg("price").alias("mean_price"),
        avg("stock_quantity").alias("mean_stock"),
        F.sum("all_units").alias("total_sold"),
    )


def segment_report(sold: DataFrame, model: DataFrame) -> DataFrame:
    """Size, means and all-time units of each segment of ``sales.product_sales``, and its share of all units."""
    segments = (
        _aggregate_segments(sold, model, ())
        .orderBy("mean_price")
        .limit(len(SEGMENT_NAMES))
    )
    return segments.withColumn(
        "share",
        try_divide("total_sold", F.sum("total_sold").over(Window.partitionBy())),
    )


def category_segment_report(sold: DataFrame, model: DataFrame) -> DataFrame:
    """Size, means and all-time units of each category's own segments, beside the category's totals."""
    category = Window.partitionBy("category")
    totals = {
        "category_members": F.sum("members").over(category),
        "category_sold": F.sum("total_sold").over(category),
    }
    return (
        _aggregate_segments(sold, model, ["category"])
        .drop("product_count")
        .withColumns(totals)
    )


def refine_bands(products: DataFrame) -> DataFrame:
    """Segments grown from the fixed price bands instead of random starts, and so the same on every run."""
    distinct_points = (
        members(products).groupBy(*FEATURES).agg(count("*").alias("weight"))
    )
    band = array_position(lit(list(PRICE_BANDS)), price_band(col("price"))) - 1
    deviations = (
        members(products).agg(*_scaling_aggregates()).select(*_STDDEV_COLUMNS).first()
    )
    with cached(distinct_points.withColumn("band", band)) as all_points:
        # Every step is a job of its own, so it should start no more tasks than it has work for.
        points = all_points.coalesce(1 + all_points.count() // _POINTS_PER_TASK)
        clusters = _collect_cluster_stats(points, col("band"))
        centres = {index: clusters[index].mean for index in sorted(clusters)}
        steps, shift = 0, float("inf")
        while centres and steps < MAX_ITERATIONS and shift > TOLERANCE:
            clusters = _collect_cluster_stats(
                points, _nearest_centroid(centres, deviations)
            )
            moved = centres | {
                index: cluster.mean for index, cluster in clusters.items()
            }
            shift = np.sum(
                (np.subtract(list(moved.values()), list(centres.values())) / deviations)
                ** 2
            )
            centres, steps = moved, steps + 1
    sizes = {
        index: (cluster.members, cluster.stayed) for index, cluster in clusters.items()
    }
    rows = [
        (PRICE_BANDS[index], *sizes.get(index, (0, 0)), *centre, steps)
        for index, centre in centres.items()
    ]
    schema = "start_band string, members long, stayed long, centre_price double, centre_stock double, rounds int"
    return products.sparkSession.createDataFrame(rows, schema)


def _collect_cluster_stats(points: DataFrame, cluster: Column) -> dict[int, Row]:
    """Size and mean of the at most three clusters of weighted points."""
    mean = ", ".join(f"sum(double({name}) * weight) / sum(weight)" for name in FEATURES)
    groups = points.withColumn("cluster", cluster).groupBy("cluster")
    clusters = groups.agg(
        expr("sum(weight) AS members"),
        expr("sum(if(band = cluster, weight, 0)) AS stayed"),
        expr(f"array({mean}) AS mean"),
    )
    return {row.cluster: row for row in clusters.collect()}


def _scaling_aggregates() -> list[Column]:
    """Mean and population deviation of each feature. A constant one gets a deviation of 1, and so scales to 0."""
    means = [avg(name) for name in FEATURES]
    deviations = [
        when(spread > 0, spread).otherwise(1.0) for spread in map(stddev_pop, FEATURES)
    ]
    return [
        figure.alias(name) for figure, name in zip(means + deviations, _SCALING_COLUMNS)
    ]


def _join_group_columns(
    rows: DataFrame, per_group: DataFrame, by: Sequence[str]
) -> DataFrame:
    """The rows with the columns of their group's row. Rows whose group has none are dropped."""
    if by:
        return join_skewed_lookup(rows, per_group, by, salt_by=FEATURES)
    # The only group's row, if there is one, becomes a constant of the plan.
    found = per_group.select(to_json(struct("*"))).first()
    attached = rows.withColumn(
        "_group", from_json(lit(found and found[0]).cast("string"), per_group.schema)
    )
    return attached.filter(col("_group").isNotNull()).select(*rows.columns, "_group.*")


def _squared_distance_sql(first: _Vector, second: _Vector, deviations: _Vector) -> str:
    """SQL for the squared distance of two points in standardised units."""
    axes = [[_to_sql(term) for term in axis] for axis in zip(first, second, deviations)]
    return " + ".join(
        f"pow(({one} - {other}) / {deviation}, 2)" for one, other, deviation in axes
    )


def _to_sql(term: str | float) -> str:
    return term if isinstance(term, str) else f"{term!r}D"


def _nearest_centroid(centres: Mapping[int, _Vector], deviations: _Vector) -> Column:
    """The key of the centre nearest to a row; the smallest wins a tie."""
    options = (
        f"struct({_squared_distance_sql(FEATURES, centre, deviations)} AS distance, {key} AS key)"
        for key, centre in centres.items()
    )
    return expr(f"array_min(array({', '.join(options)})).key")


def _unpack_centroids(centres: str) -> list[_Vector]:
    return [
        [f"{centres}[{index}].{name}" for name in FEATURES]
        for index in range(len(SEGMENT_NAMES))
    ]


def _nearest_model_centroid() -> Column:
    return _nearest_centroid(
        dict(enumerate(_unpack_centroids("centres"))), _STDDEV_COLUMNS
    )


def _fit_initial_model(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """A first model, fitted to each group's grid cells."""

    def cell(name: str) -> Column:
        scaled = (col(name) - col(f"{name}_mean")) / col(f"{name}_deviation")
        # The extremes get cells of their own, so that three distinct points always make three cells.
        return (
            when(col(name) == col(f"{name}_least"), float("-inf"))
            .when(col(name) == col(f"{name}_greatest"), float("inf"))
            .otherwise(floor(asinh(scaled) / _CELL_WIDTH))
            .alias(f"{name}_cell")
        )

    scaling = points.groupBy(*by).agg(
        *_scaling_aggregates(),
        *(F.min(name).alias(f"{name}_least") for name in FEATURES),
        *(F.max(name).alias(f"{name}_greatest") for name in FEATURES),
    )
    cells = (
        _join_group_columns(points, saved(scaling) if by else scaling, by)
        .select(*by, *_SCALING_COLUMNS, *FEATURES, *map(cell, FEATURES))
        .groupBy(*by, *_SCALING_COLUMNS, *(f"{name}_cell" for name in FEATURES))
        .agg(count("*").alias("weight"), *(avg(name).alias(name) for name in FEATURES))
    )
    schema = cells.select(
        *by, *_SCALING_COLUMNS, lit(None).cast(_CENTROIDS_SCHEMA).alias("centres")
    ).schema
    return cells.groupBy(*by).applyInPandas(
        _make_cell_fitter([*by, *_SCALING_COLUMNS]), schema
    )


def _make_cell_fitter(kept: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The function that turns a group's cells into one row of the ``kept`` columns and its centres."""

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        if len(cells) < len(SEGMENT_NAMES):
            return cells[kept].head(0).assign(centres=None)
        cells = cells.sort_values([f"{name}_cell" for name in FEATURES])
        deviations = cells[_STDDEV_COLUMNS].to_numpy()[0]
        scaled = cells[list(FEATURES)].to_numpy() / deviations
        centres = kmeans.fit_kmeans(
            scaled, cells["weight"].to_numpy(), len(SEGMENT_NAMES), NUM_STARTS, SEED
        )
        unscaled = sorted((centres * deviations).tolist())
        return (
            cells[kept]
            .head(1)
            .assign(centres=[[dict(zip(FEATURES, centre)) for centre in unscaled]])
        )

    return fit


def _run_lloyd_iteration(
    points: DataFrame, model: DataFrame, by: Sequence[str]
) -> DataFrame:
    """One of Lloyd's steps over all points. A group that has ``settled`` keeps its centres.

    Settling needs the means in the order of their centres, so that names by centre are also names by mean price.
    """

    def per_centre(coordinate: Callable[[int, str], Column]) -> Column:
        indexes = range(len(SEGMENT_NAMES))
        return array(
            *(
                struct(*(coordinate(index, name).alias(name) for name in FEATURES))
                for index in indexes
            )
        )

    def current(index: int, name: str) -> Column:
        return F.first(col("centres")[index][name])

    def mean_or_current(index: int, name: str) -> Column:
        return coalesce(
            avg(when(col("cluster") == index, col(name))), current(index, name)
        )

    moves = zip(_unpack_centroids("centres"), _unpack_centroids("moved"))
    shift = expr(
        " + ".join(
            _squared_distance_sql(old, new, _STDDEV_COLUMNS) for old, new in moves
        )
    )
    return (
        _join_group_columns(points, model, by)
        .withColumn("cluster", _nearest_model_centroid())
        .groupBy(*by, *_SCALING_COLUMNS)
        .agg(
            per_centre(current).alias("centres"),
            per_centre(mean_or_current).alias("moved"),
        )
        .withColumn(
            "settled", (shift <= TOLERANCE) & (col("moved") == sort_array("moved"))
        )
        .selectExpr(
            *by,
            *_SCALING_COLUMNS,
            "if(settled, centres, sort_array(moved)) AS centres",
            "settled",
        )
    )
