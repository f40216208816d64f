"""Test that the code paths for large or skewed data match the results of the default paths."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    format_string,
    lag,
    lit,
    pmod,
    when,
    xxhash64,
)

from cinelake.operators import catalog, choices, dimensions, history, ordering, pages
from cinelake.operators.genres import GenreLookup
from cinelake.plans import dashboard, dashboard_sql, topic_sql
from cinelake.sources.dataset import load
from tests.support import assert_rows_equal, collect_sorted_rows, query_duckdb


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which hot key 0 has half of the rows.

    The hot key has short runs of equal values and one very long run.
    """
    n = col("id")
    return spark.range(3_000).select(
        when(n % 2 == 0, 0).otherwise(n % 97).alias("key"),
        n.alias("n"),
        when(n.between(500, 2_000), 1)
        .otherwise(pmod(xxhash64(n), lit(3)))
        .alias("value"),
    )


def test_sliced_running_max_matches_window_function(skewed):
    noisy_df = skewed.withColumn("value", col("n") + col("value") * 400)
    window = (
        Window.partitionBy("key")
        .orderBy("n")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = ordering.with_preceding_max(
        noisy_df, ["key"], ["n"], "value", "highest", slices=23
    )
    assert_rows_equal(
        actual_df,
        collect_sorted_rows(
            noisy_df.withColumn("highest", F.max("value").over(window))
        ),
    )


def test_sliced_run_numbers_match_window_function(skewed):
    window = Window.partitionBy("key").orderBy("n")
    flagged_df = skewed.withColumn(
        "run", ~col("value").eqNullSafe(lag("value").over(window))
    )
    actual_df = ordering.with_run_number(
        skewed, ["key"], ["n"], "value", "run", slices=23
    )
    assert_rows_equal(
        actual_df,
        collect_sorted_rows(flagged_df.withColumn("run", count_if("run").over(window))),
    )


def test_sliced_row_numbers_match_single_task_result(skewed):
    sort_orders = {"down": [desc("n")], "by_key": [asc("key"), asc("n")]}
    actual_df = ordering.with_row_numbers(
        skewed, sort_orders, start=0, one_task_rows=10, slices=7
    )
    assert_rows_equal(
        actual_df,
        collect_sorted_rows(ordering.with_row_numbers(skewed, sort_orders, start=0)),
    )


@pytest.mark.parametrize(
    "operator, sql",
    [
        (history.rating_history, topic_sql.TITLE_RATING_HISTORY),
        (history.stale_messages, topic_sql.STALE_MESSAGES),
    ],
    ids=["rating_history", "stale_messages"],
)
def test_title_history_split_across_slices_matches_duckdb(
    spark, odd_dir, operator, sql
):
    assert_rows_equal(
        operator(load(spark, odd_dir, "raw_messages"), slices=19),
        query_duckdb(odd_dir, sql),
    )


@pytest.mark.parametrize(
    "method, table",
    [
        (GenreLookup.for_analysis, "media"),
        (GenreLookup.for_export, "media"),
        (GenreLookup.clean_text, "title_sheet"),
        (GenreLookup.enrich_movies, "lake_movies"),
    ],
)
def test_lookup_over_inline_limit_falls_back_to_join(spark, odd_dir, method, table):
    genres_df = load(spark, odd_dir, "genre_names")
    input_df = load(spark, odd_dir, table)
    joined_df = method(GenreLookup(genres_df, inline_limit=1), input_df)
    assert_rows_equal(
        joined_df, collect_sorted_rows(method(GenreLookup(genres_df), input_df))
    )


def test_kpis_match_duckdb_with_more_rating_thresholds_than_bands(spark, odd_dir):
    lookup = GenreLookup(load(spark, odd_dir, "genre_names"))
    titles_df = catalog.analysis_view(load(spark, odd_dir, "media"), lookup)
    actual_df = choices.kpis(
        titles_df, load(spark, odd_dir, "filter_choices"), max_bands=2
    )
    assert_rows_equal(
        actual_df, query_duckdb(odd_dir, dashboard_sql.KPIS_PER_FILTER_CHOICE)
    )


def test_filter_choices_over_broadcast_limit_are_salted(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(dimensions, "MAX_BROADCAST_BYTES", 0)
    actual_df = dashboard.kpis_per_filter_choice(spark, odd_dir)
    assert "_salt" in actual_df._jdf.queryExecution().optimizedPlan().toString()
    assert_rows_equal(
        actual_df, query_duckdb(odd_dir, dashboard_sql.KPIS_PER_FILTER_CHOICE)
    )


def test_crawl_report_detects_missing_page_across_page_blocks(spark):
    pages_df = (
        spark.range(1, 140_000)
        .filter("id <> 70000")
        .select(
            lit(1).alias("crawl_id"),
            lit("tmdb").alias("source"),
            col("id").cast("int").alias("page"),
            lit(200).alias("status"),
            format_string('{"results": [{"id": %d}]}', "id").alias("body"),
        )
    )
    assert_rows_equal(
        pages.crawl_report(pages_df), [(1, "tmdb", 70_000, "missing", 69_999, 69_999)]
    )
