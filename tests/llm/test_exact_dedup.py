"""Tests for exact deduplication and its Bloom filter."""

from pyspark.sql.functions import spark_partition_id

from shelftally.llm import bloom
from shelftally.llm.bloom import BloomFilter
from shelftally.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from shelftally.llm.joins import bloom_filtered_join, salted_join
from tests.llm.corpus import make_df
from tests.support import assert_same_rows, values

ROWS = [
    (1, "a b"),
    (2, "a\t b"),
    (3, "ab\r\n"),
    (4, "a\xa0b"),
    *[(5, "A b")] * 2,
    (None, "A b"),
    (6, None),
    (7, ""),
]


def test_dedup_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    assert values(
        exact_duplicate_groups(make_df(spark, ROWS)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (None, 5, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 3, False),
        (5, 5, 3, True),
        (6, 6, 2, True),
        (7, 6, 2, False),
    ]
    assert values(drop_exact_duplicates(make_df(spark, ROWS)), "doc_id") == [2, 4, 5, 6]


def test_bloom_filter_contains_all_duplicate_keys_with_few_false_positives(spark):
    keys_df = spark.range(60_000).selectExpr(
        "if(id < 10000, 0, if(id < 22000, id div 2, id)) AS key"
    )
    candidates_df, unique_df = BloomFilter.of_repeated_keys(keys_df, "key").split(
        keys_df, "key"
    )
    assert unique_df.filter("key < 22000").isEmpty()
    assert 22_000 <= candidates_df.count() == 60_000 - unique_df.count() < 22_100


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MOST_PAGES", 1)
    docs_df = spark.range(90_000).selectExpr(
        "id AS doc_id", "string(if(id < 60000, id div 2, id)) AS text"
    )
    assert drop_exact_duplicates(docs_df).count() == 60_000


def test_skewed_group_spans_partitions_and_unique_rows_skip_shuffle(
    spark, settings, capsys
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    groups_df = exact_duplicate_groups(docs_df)
    duplicates_df = groups_df.withColumn("task", spark_partition_id()).filter(
        "group_size = 3000"
    )
    assert max(values(duplicates_df.groupBy("task").count(), "count")) < 2000
    groups_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
    assert "hashpartitioning" not in plan[plan.rindex("BroadcastHashJoin") :]


def test_bloom_filtered_salted_join_matches_plain_join(spark, as_if_huge):
    left_df = spark.range(600).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 4 WHEN id % 7 > 0 THEN id END AS key"
    )
    right_df = spark.range(0, 600, 4).selectExpr("id AS key", "-id AS fact")
    for how in ("inner", "left"):
        assert_same_rows(
            bloom_filtered_join(left_df, right_df, "key", how),
            left_df.join(right_df, "key", how),
        )


def test_salted_join_distributes_hot_key_with_identical_rows(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(300_000, numPartitions=40).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = salted_join(
        skewed_df, spark.range(300_000).selectExpr("id AS key", "-id AS fact"), "key"
    )
    assert (
        max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 60_000
    )
