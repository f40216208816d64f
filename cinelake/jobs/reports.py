"""Build the dashboard and summary report tables. Visualization is left to a BI tool."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode_outer,
    lit,
    when,
    zeroifnull,
)

from cinelake.functions.genre_text import report_genres
from cinelake.operators import catalog
from cinelake.operators.catalog import Filters
from cinelake.operators.distributions import (
    rating_density,
    rating_histogram,
    rating_counts,
    year_histogram,
)
from cinelake.operators.frames import union_all
from cinelake.operators.genres import GenreLookup
from cinelake.session import run_concurrently, materialize
from cinelake.sources.tables import save

REPORT_BINS = 20


def build_dashboard_panels(
    counts: DataFrame, genre_stats: DataFrame, top_titles: DataFrame
) -> DataFrame:
    """Return dashboard chart data in long format: ``panel``, ``item``, count and mean rating.

    ``counts`` holds the filtered title counts (``titles``) by year, type and rating.
    """
    top_genres = catalog.genre_panels(genre_stats)
    panels = [
        _to_panel_rows(_aggregate_kpis(counts), "total", lit("all")),
        _to_panel_rows(
            _aggregate_kpis(counts, "release_year"), "year", col("release_year")
        ),
        _to_panel_rows(_aggregate_kpis(counts, "type"), "type", col("type")),
        _to_panel_rows(
            rating_histogram(_count_by_rating(counts)), "rating_bin", col("bin")
        ),
        _to_panel_rows(catalog.aggregate_by(top_titles, "id"), "top_title", col("id")),
        _to_panel_rows(top_genres, concat(lit("top_genre_"), "panel"), col("genre")),
    ]
    return union_all(panels).withColumnRenamed("part", "panel")


def write_dashboard(
    media: DataFrame,
    lookup: GenreLookup,
    output_path: str,
    filters: Filters = Filters(),
) -> dict[str, DataFrame]:
    """Write each dashboard table to a directory of the same name under ``output_path``.

    Slider ranges and genre options ignore the filters. Titles are scanned three times: for counts
    by year, type and rating, for genre statistics, and for the top titles. All other tables are
    derived from those small results.
    """
    spark = media.sparkSession
    is_shown = filters.test().alias("shown")
    titles = catalog.analysis_view(media, lookup)
    exploded = titles.select(is_shown, "rating", explode_outer("genres").alias("genre"))
    filtered_titles = filters.apply(
        catalog.analysis_view(filters.narrow(media), lookup)
    )
    grouped = titles.groupBy(is_shown, "release_year", "type", "rating")
    scans = [
        partial(materialize, grouped.agg(count("*").alias("titles"))),
        partial(
            materialize,
            exploded.groupBy("shown", "genre").agg(*catalog.count_and_mean()),
        ),
        partial(
            save,
            catalog.top_titles(filtered_titles.select("id", "title", "type", "rating")),
            f"{output_path}/top_titles",
        ),
    ]
    all_counts, genre_stats, top_titles = run_concurrently(spark, scans)
    counts, genre_stats = all_counts.filter("shown"), genre_stats.filter(
        col("genre").isNotNull()
    )
    builders = {
        "panels": lambda: build_dashboard_panels(
            counts, genre_stats.filter("shown").drop("shown"), top_titles
        ),
        "kpis": lambda: _aggregate_kpis(counts),
        "rating_density": lambda: rating_density(_count_by_rating(counts)).drop(
            "titles"
        ),
        "slider_ranges": lambda: catalog.slider_ranges(all_counts),
        "genre_options": lambda: catalog.genre_options(genre_stats),
    }

    def write(name: str) -> tuple[str, DataFrame]:
        return name, save(builders[name](), f"{output_path}/{name}")

    return dict(
        run_concurrently(spark, [partial(write, name) for name in builders]),
        top_titles=top_titles,
    )


def build_summary_report(sheet: DataFrame) -> DataFrame:
    """Summarize an unfiltered flat title export by release year, rating, type and genre."""
    with_genres = sheet.withColumn("genres", report_genres(col("genres")))
    sections = [
        _to_panel_rows(
            year_histogram(catalog.with_release_year(sheet)),
            "year_bin",
            col("bin_year"),
        ),
        _to_panel_rows(
            rating_histogram(rating_counts(sheet), REPORT_BINS),
            "rating_bin",
            col("bin"),
        ),
        _to_panel_rows(catalog.aggregate_by(sheet, "type"), "type", col("type")),
        _to_panel_rows(catalog.genre_totals(with_genres), "genre", col("genre")),
    ]
    return union_all(sections).withColumnRenamed("part", "section")


def write_summary_report(sheet: DataFrame, output_path: str) -> DataFrame:
    return save(build_summary_report(sheet), output_path)


def write_analytics_table(
    media: DataFrame, lookup: GenreLookup, output_path: str
) -> DataFrame:
    """Write the titles with dates and genre names resolved.

    Each file is sorted by release year so that year filters can skip most Parquet pages.
    """
    titles = catalog.analysis_view(media, lookup)
    return save(titles.sortWithinPartitions("release_year"), output_path)


def write_cube(media: DataFrame, lookup: GenreLookup, output_path: str) -> DataFrame:
    """Write aggregates for every combination of type, year and genre, excluding undated titles."""
    return save(
        catalog.build_cube(Filters().apply(catalog.analysis_view(media, lookup))),
        output_path,
    )


def _aggregate_kpis(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate title counts into KPIs, overall or by ``group_cols``, excluding null group keys."""
    rating, titles = col("rating"), col("titles")
    weighted_mean = F.sum(rating * titles) / F.sum(when(rating.isNotNull(), titles))
    aggs = zeroifnull(F.sum(titles)).alias("titles"), zeroifnull(weighted_mean).alias(
        "avg_rating"
    )
    return (
        counts.dropna(subset=list(group_cols))
        .groupBy(*group_cols)
        .agg(*aggs, *catalog.year_span())
    )


def _count_by_rating(counts: DataFrame) -> DataFrame:
    return _aggregate_kpis(counts, "rating").select("rating", "titles")


def _to_panel_rows(stats: DataFrame, panel: Column | str, item: Column) -> DataFrame:
    labels = lit(panel).alias("part"), item.cast("string").alias("item")
    return stats.select(*labels, "titles", "avg_rating")
