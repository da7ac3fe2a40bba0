"""Check price segments against a reference k-means implementation run on the full dataset."""

import numpy as np
import pandas as pd
import pytest

from shelftally.functions.labels import (
    MEDIUM_BAND_MIN_PRICE,
    MEDIUM_BAND_MAX_PRICE,
    PRICE_BANDS,
    SEGMENT_NAMES,
)
from shelftally.operators import segments
from shelftally.plans.segments import queries
from tests.support import assert_same_rows, query_duckdb, make_df, values

FEATURES = list(segments.FEATURES)


@pytest.fixture(scope="module")
def members(shop) -> pd.DataFrame:
    units_sold_sql = "SELECT coalesce(sum(stock_decreased), 0) FROM stock_history WHERE product_id = p.product_id"
    sql = f"SELECT *, ({units_sold_sql} AND stock_decreased > 0) AS sold FROM products p WHERE price > 0"
    return pd.DataFrame(query_duckdb(shop, sql)).dropna(subset="stock_quantity")


def standardize_features(pdf: pd.DataFrame) -> np.ndarray:
    points = pdf[FEATURES].to_numpy(float)
    return (points - points.mean(axis=0)) / np.where(
        points.std(axis=0) > 0, points.std(axis=0), 1
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def run_lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's algorithm and return the last assigned labels, final centroids and iteration count."""
    for iteration in range(1, 301):
        labels = squared_distances(points, centroids).argmin(axis=1)
        new_centroids = np.array(
            [
                points[labels == k].mean(axis=0) if k in labels else old
                for k, old in enumerate(centroids)
            ]
        )
        shift, centroids = ((new_centroids - centroids) ** 2).sum(), new_centroids
        if shift <= 1e-4:
            break
    return labels, centroids, iteration


def compute_min_inertia(points: np.ndarray) -> float:
    rng = np.random.default_rng(0)
    fits = (
        run_lloyd_kmeans(points, rng.choice(points, 3, replace=False))[1]
        for _ in range(100)
    )
    return min(
        squared_distances(points, centroids).min(axis=1).sum() for centroids in fits
    )


def compute_reported_inertia(pdf: pd.DataFrame, report: pd.DataFrame) -> float:
    """Return the within-cluster sum of squares: the total minus the between-cluster sum for the reported means."""
    points = pdf[FEATURES].to_numpy(float)
    means = (
        report[["mean_price", "mean_stock"]].to_numpy() - points.mean(axis=0)
    ) / points.std(axis=0)
    return (standardize_features(pdf) ** 2).sum() - report["members"].to_numpy() @ (
        means**2
    ).sum(axis=1)


def make_products_from_points(spark, *points: tuple[int | None, int | None]):
    rows = [
        {"product_id": str(index), **dict(zip(FEATURES, point))}
        for index, point in enumerate(points)
    ]
    return make_df(spark, "products", rows)


def test_cluster_assignments_are_near_optimal(spark, shop, members):
    labelled_pdf = queries.price_segment_members(spark, shop).toPandas()
    assert sorted(labelled_pdf["product_id"]) == sorted(members["product_id"])
    points = standardize_features(labelled_pdf)
    labels = labelled_pdf["price_segment"].map(SEGMENT_NAMES.index).to_numpy()
    means = np.array([points[labels == k].mean(axis=0) for k in range(3)])
    assert list(means[:, 0]) == sorted(means[:, 0])
    assert (squared_distances(points, means).argmin(axis=1) == labels).mean() >= 0.99
    assert ((points - means[labels]) ** 2).sum() <= 1.01 * compute_min_inertia(points)


def test_segment_report_totals_include_all_members(spark, shop, members):
    report = queries.price_segments(spark, shop).toPandas().sort_values("mean_price")
    assert tuple(report["price_segment"]) == SEGMENT_NAMES
    totals = [len(members), members["name"].count(), members["sold"].sum()]
    assert report[["members", "product_count", "total_sold"]].sum().tolist() == totals
    assert report["share"].tolist() == pytest.approx(
        (report["total_sold"] / totals[2]).tolist()
    )
    assert compute_reported_inertia(members, report) <= 1.01 * compute_min_inertia(
        standardize_features(members)
    )


def test_segments_are_fitted_per_category(spark, shop, members):
    reports = dict(
        list(
            queries.price_segments_by_category(spark, shop)
            .toPandas()
            .groupby("category")
        )
    )
    eligible = {
        category: pdf
        for category, pdf in members.groupby("category")
        if len(pdf.drop_duplicates(FEATURES)) >= 3
    }
    assert reports.keys() == eligible.keys()
    for category, report in reports.items():
        assert tuple(report.sort_values("mean_price")["price_segment"]) == SEGMENT_NAMES
        assert {report["members"].sum(), *report["category_members"]} == {
            len(eligible[category])
        }
        assert {report["total_sold"].sum(), *report["category_sold"]} == {
            eligible[category]["sold"].sum()
        }
    inertia = sum(
        compute_reported_inertia(eligible[category], report)
        for category, report in reports.items()
    )
    assert inertia <= 1.02 * sum(
        compute_min_inertia(standardize_features(pdf)) for pdf in eligible.values()
    )


def test_scoring_assigns_observed_products_to_nearest_saved_centroid(
    spark, shop, members
):
    scored_df = queries.price_segment_scoring(spark, shop)
    latest_observations_sql = """
        SELECT product_id, price, stock_quantity FROM observations
        WHERE product_id IS NOT NULL AND stock_quantity IS NOT NULL AND price > 0
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY observed_at DESC, seq DESC) = 1"""
    assert_same_rows(
        scored_df.select("product_id", *FEATURES),
        query_duckdb(shop, latest_observations_sql),
    )

    scored_pdf = scored_df.toPandas()
    stddevs = members[FEATURES].to_numpy(float).std(axis=0)
    centroids = (
        np.unique(scored_pdf[["centre_price", "centre_stock"]].to_numpy(), axis=0)
        / stddevs
    )
    nearest = squared_distances(
        scored_pdf[FEATURES].to_numpy() / stddevs, centroids
    ).argmin(axis=1)
    assert [SEGMENT_NAMES[k] for k in nearest] == scored_pdf["price_segment"].tolist()
    inertia = (
        squared_distances(members[FEATURES].to_numpy(float) / stddevs, centroids)
        .min(axis=1)
        .sum()
    )
    assert inertia <= 1.01 * compute_min_inertia(standardize_features(members))


def test_refined_bands_match_reference_kmeans(spark, shop, members):
    points = standardize_features(members)
    raw_points = members[FEATURES].to_numpy(float)
    bands = np.digitize(
        members["price"], [MEDIUM_BAND_MIN_PRICE, MEDIUM_BAND_MAX_PRICE + 1]
    )
    labels, centroids, iterations = run_lloyd_kmeans(
        points, np.array([points[bands == k].mean(axis=0) for k in range(3)])
    )
    actual = {
        row.start_band: row[1:]
        for row in queries.price_segments_from_bands(spark, shop).collect()
    }
    for k, centroid in enumerate(
        centroids * raw_points.std(axis=0) + raw_points.mean(axis=0)
    ):
        expected = (
            (labels == k).sum(),
            ((labels == k) & (bands == k)).sum(),
            *centroid,
            iterations,
        )
        assert actual[PRICE_BANDS[k]] == pytest.approx(expected, rel=1e-9)


def test_emptied_band_keeps_previous_centroid(spark):
    refined_df = segments.refine_bands(
        make_products_from_points(
            spark, (31_000, 1), (32_000, 1), (74_000, 1), (76_000, 1)
        )
    )
    assert refined_df.collect() == [
        ("low", 2, 1, 31_500, 1, 2),
        ("medium", 0, 0, 53_000, 1, 2),
        ("high", 2, 1, 75_000, 1, 2),
    ]
    assert segments.refine_bands(
        make_products_from_points(spark, (5, 1))
    ).collect() == [("low", 1, 1, 5, 1, 1)]


def test_fewer_than_three_distinct_points_yield_no_segments(spark):
    products_df = make_products_from_points(
        spark, (1, 1), (1, 1), (2, 1), (0, 7), (None, 8), (9, None)
    )
    assert segments.label(products_df, segments.fit_segments(products_df)).isEmpty()


def test_three_distinct_points_yield_three_segments_regardless_of_distance(spark):
    products_df = make_products_from_points(
        spark, (1000, 5), (1000, 5), (1001, 5), (10**12, 5)
    )
    labelled_df = segments.label(products_df, segments.fit_segments(products_df))
    assert [name for _, name in values(labelled_df, "price", "price_segment")] == [
        SEGMENT_NAMES[0],
        *SEGMENT_NAMES,
    ]
