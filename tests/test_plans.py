"""Check the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from cinelake.feeds import FEEDS
from cinelake.operators.pages import explode_page_messages, parse_pages
from cinelake.plans import classifier, dashboard, feeds, sheets, topic
from cinelake.session import settings
from cinelake.sources.dataset import load


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_adaptive_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        feeds.crawl_stop_pages,
        topic.merge_lake_fields,
        topic.daily_catalog_backfill,
        topic.topic_offset_audit,
        dashboard.rating_histogram,
        dashboard.rating_density,
        dashboard.rating_slider_sweep,
        dashboard.approx_genre_density,
        dashboard.kpis_per_filter_choice,
        dashboard.top_titles_per_filter_choice,
        dashboard.top_genres_per_filter_choice,
        dashboard.histograms_per_filter_choice,
        classifier.classification_report,
    ],
)
def test_no_python_udfs_cartesian_products_or_nested_loop_joins(
    spark, sample_dir, query
):
    assert not re.search(
        "EvalPython|Cartesian|NestedLoop", get_executed_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        sheets.resolve_genres,
        sheets.clean_sheet_genres,
        sheets.scan_training_csv,
        dashboard.filter_titles,
        dashboard.explode_genres,
        classifier.prepare_training_examples,
    ],
)
def test_narrow_transformations_do_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in get_executed_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        feeds.scan_show_pages,
        topic.daily_catalog_backfill,
    ],
)
def test_json_is_parsed_once_per_row(spark, sample_dir, query):
    assert get_executed_plan(query(spark, sample_dir)).count("parseJson") == 1


def test_filter_titles_pushes_down_predicates_and_prunes_columns(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(dashboard.filter_titles(spark, sample_dir))
    [pushed_filters] = re.findall(r"PushedFilters: \[[^]]*", plan)
    assert "GreaterThanOrEqual(rating,6.5)" in pushed_filters
    assert "GreaterThanOrEqual(release_date,2000)" in pushed_filters
    assert "LessThanOrEqual(release_date,2020-12-31)" in pushed_filters
    assert "summary" not in plan


def test_publish_plan_has_one_scan_and_one_json_parse_per_feed(spark, sample_dir):
    plan = get_executed_plan(
        explode_page_messages(parse_pages(load(spark, sample_dir, "feed_pages")))
    )
    assert plan.count("parseJson") == len(FEEDS) and plan.count("FileScan") == 1


def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        dashboard.top_titles(spark, sample_dir)
    )
    per_filter_plan = get_executed_plan(
        dashboard.top_titles_per_filter_choice(spark, sample_dir)
    )
    assert len(re.findall("WindowGroupLimit .* Partial", per_filter_plan)) == 2


@pytest.mark.parametrize("query", [feeds.crawl_stop_pages, topic.topic_offset_audit])
def test_crawl_and_offset_queries_avoid_window_sorts(spark, sample_dir, query):
    assert "Window" not in get_executed_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query, column",
    [
        (feeds.crawl_stop_pages, "body"),
        (dashboard.approx_genre_density, "release_date"),
        (dashboard.histograms_per_filter_choice, "release_date"),
        (classifier.classification_report, "predicted"),
    ],
)
def test_reused_table_is_scanned_once(spark, sample_dir, query, column):
    plan = get_final_adaptive_plan(query(spark, sample_dir))
    assert len(re.findall(rf"FileScan parquet \[[^]]*{column}#", plan)) == 1
