import pytest

from cinelake.jobs import reports
from cinelake.operators.catalog import Filters
from cinelake.operators.distributions import (
    rating_density,
    rating_histogram,
    rating_counts,
    year_histogram,
)
from cinelake.operators.genres import GenreLookup
from cinelake.schemas import GENRE_NAMES, MEDIA
from cinelake.sources.tables import read_table
from tests.support import assert_rows_equal, make_df

TITLES = [
    ("tmdb_1", "Old", "movie", "1990-01-01", ["21"], 9.0, None, 0, "tmdb"),
    ("tmdb_2", "Poor", "movie", "2001-01-01", ["21"], 2.0, None, 0, "tmdb"),
    ("tmdb_3", "Fine", "movie", "2002-01-01", ["5", "21"], 7.0, None, 0, "tmdb"),
    ("tvmaze_1", "Good", "tvshow", "2000-12-31", [" Drama"], 8.0, None, 0, "tvmaze"),
    ("tvmaze_2", "Other", "tvshow", "2001-01-01", ["drama"], 8.0, None, 0, "tvmaze"),
    ("tvmaze_3", "Undated", "tvshow", "", ["Drama", "War"], 0.0, None, 0, "tvmaze"),
]


@pytest.fixture(scope="module")
def lookup(spark):
    return GenreLookup(make_df(spark, [(21, "Drama")], GENRE_NAMES))


def count_ratings(spark, *ratings):
    return rating_counts(make_df(spark, zip(ratings), "rating double"))


def test_filters_apply_to_panels_but_not_filter_options(spark, lookup, tmp_path):
    filters = Filters(min_rating=7, genres=["Drama"], years=(2000, 2002))
    tables = reports.write_dashboard(
        make_df(spark, TITLES, MEDIA), lookup, tmp_path, filters
    )
    assert_rows_equal(tables["kpis"], [(2, 7.5, 2000, 2002)])
    assert_rows_equal(
        tables["top_titles"].select("rank", "title"), [(1, "Good"), (2, "Fine")]
    )
    assert tables["rating_density"].count() == 200
    assert_rows_equal(tables["slider_ranges"], [(0.0, 10.0, 1990, 2002)])
    assert_rows_equal(
        tables["genre_options"].select("genre"), zip(["5", "Drama", "War", "drama"])
    )


def test_dashboard_scans_titles_three_times(spark, lookup, tmp_path):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    media_df = make_df(spark, TITLES, MEDIA).coalesce(1).mapInArrow(count_scans, MEDIA)
    reports.write_dashboard(media_df, lookup, tmp_path)
    assert scan_count.value == 3


def test_dashboard_shows_only_total_for_missing_table(spark, lookup, tmp_path):
    empty_df = read_table(spark, tmp_path / "media", MEDIA, ["id"])
    assert_rows_equal(
        reports.write_dashboard(empty_df, lookup, tmp_path)["panels"],
        [("total", "all", 0, 0.0)],
    )


def test_analytics_table_is_overwritten_and_supports_dashboard_filters(
    spark, lookup, tmp_path
):
    reports.write_analytics_table(make_df(spark, TITLES[:2], MEDIA), lookup, tmp_path)
    df = reports.write_analytics_table(make_df(spark, TITLES, MEDIA), lookup, tmp_path)
    assert [Filters(years=None).apply(df).count(), Filters().apply(df).count()] == [
        6,
        5,
    ]


def test_last_rating_bin_includes_upper_edge(spark):
    bins = rating_histogram(count_ratings(spark, 0.0, 5.0, 10.0, None), 20).select(
        "bin", "titles"
    )
    assert_rows_equal(bins, [(n, int(n in (0, 10, 19))) for n in range(20)])


@pytest.mark.parametrize("bins, middle", [(15, 7), (20, 10)])
def test_identical_ratings_fall_in_middle_bin_of_expanded_range(spark, bins, middle):
    actual_df = rating_histogram(count_ratings(spark, 0.1, 0.1), bins).select(
        "bin", "lower_edge", "titles"
    )
    assert_rows_equal(
        actual_df, [(n, n / bins - 0.4, 2 * (n == middle)) for n in range(bins)]
    )


@pytest.mark.parametrize("ratings", [[], [7.0], [0.1] * 3])
def test_rating_density_is_empty_without_variance(spark, ratings):
    assert rating_density(count_ratings(spark, *ratings)).collect() == []


@pytest.mark.parametrize(
    "years, expected",
    [
        ([2000, 2002, 2003, 2003, None], [(2000, 1), (2001, 0), (2002, 3)]),
        ([2000, 2000], [(2000, 2)]),
        ([None], []),
    ],
)
def test_last_year_bin_spans_two_years(spark, years, expected):
    titles_df = make_df(
        spark, [(year, 1.0) for year in years], "release_year int, rating double"
    )
    assert_rows_equal(year_histogram(titles_df).drop("avg_rating"), expected)
