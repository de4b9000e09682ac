"""Tests for the pre-shuffle Bloom filter on child rows, checked against plain joins and Spark shuffle metrics."""

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from forwardbook.functions.screens import MAX_KEYS_PER_BLOCK, KeyScreen
from forwardbook.operators.bookings import CurrentVersions, build_facts
from forwardbook.operators.positions import is_open_on_any_date
from forwardbook.schemas import COUNTRY_COLUMNS, TAG_COLUMNS
from tests.support import (
    FeedBuilder,
    assert_same_rows,
    generate_edge_case_feeds,
    collect_sorted_rows,
)

TODAY = date(2026, 4, 24)


def count_first_shuffle_rows(df: DataFrame, column: str) -> int:
    """Run the query and return the number of rows written by the first shuffle that includes the given column."""

    def get_shuffle_counts(node) -> list[int]:
        if node.nodeName().endswith("QueryStage"):
            return get_shuffle_counts(node.plan())
        children = node.children()
        row_counts = [
            count
            for i in range(children.size())
            for count in get_shuffle_counts(children.apply(i))
        ]
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        return row_counts

    df.collect()
    return get_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan())[0]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(220_000).select(lit("acme").alias("tenant_id"), "id")
    bloom_filter = KeyScreen.of(keys_df.filter(col("id") < 20_000), ["tenant_id", "id"])
    match_counts = dict(
        bloom_filter.apply(keys_df).groupBy(col("id") < 20_000).count().collect()
    )
    assert match_counts[True] == 20_000 and match_counts[False] < 2000
    assert bloom_filter.words.count() <= bloom_filter.blocks < 500


def test_bloom_filter_handles_nulls_duplicates_and_empty_inputs(spark):
    df = spark.createDataFrame(
        [(None, 1), ("", None), ("a", 2), ("a", 2)], "name string, number long"
    )
    assert collect_sorted_rows(
        KeyScreen.of(df, df.columns).apply(df), "*"
    ) == collect_sorted_rows(df, "*")
    assert KeyScreen.of(df.limit(0), df.columns).apply(df).isEmpty()
    assert KeyScreen.of(df, df.columns).apply(df.limit(0)).isEmpty()


def test_bloom_filter_respects_max_blocks(spark):
    probe_df = spark.range(5000)
    full_filter = KeyScreen.of(
        spark.range(4 * MAX_KEYS_PER_BLOCK), ["id"], max_blocks=4
    )
    assert full_filter.words.count() == 4
    assert (
        full_filter.apply(probe_df).filter(col("id") < 4 * MAX_KEYS_PER_BLOCK).count()
        == 4 * MAX_KEYS_PER_BLOCK
    )
    assert (
        KeyScreen.of(
            spark.range(4 * MAX_KEYS_PER_BLOCK + 1), ["id"], max_blocks=4
        ).apply(probe_df)
        is probe_df
    )


@pytest.mark.parametrize("wanted", [False, True])
def test_prefiltered_facts_match_plain_join(spark, wanted):
    headers_df, countries_df, tags_df = generate_edge_case_feeds(seed=3).frames(spark)
    condition = is_open_on_any_date([TODAY]) if wanted else lit(True)
    current_versions = CurrentVersions.of(headers_df, condition)
    for child_df, columns in [(countries_df, COUNTRY_COLUMNS), (tags_df, TAG_COLUMNS)]:
        expected = (
            build_facts(headers_df, child_df, columns).filter(condition).toArrow()
        )
        assert expected.num_rows
        assert_same_rows(current_versions.facts(child_df, columns).toArrow(), expected)


def test_child_rows_of_superseded_and_cancelled_versions_are_not_shuffled(spark):
    feeds = FeedBuilder()
    for enquiry_no in range(200):
        for day in range(1, 11):
            feeds.save(
                enquiry_no,
                f"2026-04-{day:02}",
                "2025-11-10",
                "2026-06-15",
                {"IN": day, "KE": 1},
            )
        if enquiry_no % 2:
            feeds.cancel(enquiry_no, "2026-04-20", "2025-11-10")
    headers_df, countries_df, _ = feeds.frames(spark)

    assert (
        count_first_shuffle_rows(
            build_facts(headers_df, countries_df, COUNTRY_COLUMNS), "country_code"
        )
        == 4000
    )
    prefiltered_df = CurrentVersions.of(headers_df).facts(countries_df, COUNTRY_COLUMNS)
    assert 200 <= count_first_shuffle_rows(prefiltered_df, "country_code") < 240
    assert set(
        collect_sorted_rows(prefiltered_df, "country_code", "booking_value")
    ) == {("IN", 10), ("KE", 1)}
