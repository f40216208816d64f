"""Dashboard queries: individual metrics, the full dashboard, and metrics per filter combination.

As on the dashboard, the default filters exclude titles that have no valid release date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct

from cinelake.jobs import reports
from cinelake.operators import catalog, choices, distributions
from cinelake.operators.catalog import Filters
from cinelake.operators.genres import GenreLookup
from cinelake.schemas import MEDIA
from cinelake.session import create_scratch_dir
from cinelake.sources.dataset import load, table_path
from cinelake.sources.tables import read_table

EXAMPLE_FILTERS = Filters(
    min_rating=6.5, genres=("Drama", "Comedy"), years=(2000, 2020)
)


def dashboard_panels(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Run the dashboard job and return its panels as one long-format table."""
    media = read_table(spark, table_path(data_dir, "media"), MEDIA, ["id"])
    output_dir = create_scratch_dir(spark, "dashboard")
    return reports.write_dashboard(
        media, _load_genre_lookup(spark, data_dir), output_dir, filters
    )["panels"]


def build_analytics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the media table with parsed dates, release years and genre names."""
    media = load(spark, data_dir, "media")
    output_dir = create_scratch_dir(spark, "analytics")
    return reports.write_analytics_table(
        media, _load_genre_lookup(spark, data_dir), output_dir
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write counts and mean ratings for every combination of type, year and genre."""
    media = load(spark, data_dir, "media")
    output_dir = create_scratch_dir(spark, "cube")
    return reports.write_cube(media, _load_genre_lookup(spark, data_dir), output_dir)


def filter_titles(
    spark: SparkSession, data_dir: str, filters: Filters = EXAMPLE_FILTERS
) -> DataFrame:
    """Filter titles by minimum rating, any of the selected genres, and release year range."""
    media = filters.narrow(load(spark, data_dir, "media"))
    filtered = filters.apply(
        catalog.analysis_view(media, _load_genre_lookup(spark, data_dir))
    )
    return filtered.select("id", "title", "type", "release_year", "rating")


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of the rating and year sliders."""
    return catalog.slider_ranges(
        catalog.with_release_year(load(spark, data_dir, "media"))
    )


def genre_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre filter options with their sort positions."""
    return catalog.genre_options(catalog.genre_totals(_load_titles(spark, data_dir)))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per title and genre."""
    exploded = catalog.title_genres(_load_titles(spark, data_dir))
    return exploded.select("id", "pos", "genre", "type", "rating")


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the title count, mean rating, and first and last release year."""
    return catalog.compute_kpis(_load_dated_titles(spark, data_dir))


def yearly_titles_and_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the title count and mean rating per release year."""
    return catalog.aggregate_by(_load_dated_titles(spark, data_dir), "release_year")


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the title count and mean rating per media type (movie or show)."""
    return catalog.aggregate_by(_load_dated_titles(spark, data_dir), "type")


def genre_counts_and_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every genre by title count and by mean rating."""
    return catalog.genre_ranks(catalog.genre_totals(_load_titles(spark, data_dir)))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rating histogram with 15 equal-width bins over the observed range."""
    rating_counts = distributions.rating_counts(_load_dated_titles(spark, data_dir))
    return distributions.rating_histogram(rating_counts).drop("avg_rating")


def year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a release year histogram with one-year bins."""
    return distributions.year_histogram(_load_dated_titles(spark, data_dir)).drop(
        "avg_rating"
    )


def rating_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate (KDE) overlaid on the rating histogram."""
    rating_counts = distributions.rating_counts(_load_dated_titles(spark, data_dir))
    return distributions.rating_density(rating_counts).drop("titles")


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-rated titles."""
    top_rated = catalog.top_titles(_load_dated_titles(spark, data_dir))
    return top_rated.select("rank", "id", "title", "type", "rating")


def top_genres_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five genres with the most titles."""
    totals = catalog.genre_totals(Filters().apply(_load_titles(spark, data_dir)))
    return catalog.commonest_genres(totals).select("rank", "genre", "titles")


def top_genres_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five genres with the highest mean rating."""
    totals = catalog.genre_totals(Filters().apply(_load_titles(spark, data_dir)))
    return catalog.best_rated_genres(totals).select(
        "rank", "genre", "avg_rating", "titles"
    )


def rating_slider_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs at every threshold of the minimum-rating slider."""
    return catalog.slider_sweep(_load_dated_titles(spark, data_dir))


def catalog_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or default values per field for each media type."""
    return catalog.completeness(load(spark, data_dir, "media"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate rating quantiles, including the median, per genre."""
    return catalog.rating_quantiles(_load_titles(spark, data_dir))


def approx_genre_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the rating KDE for every single-genre filter, to within 1% of its peak."""
    dated_titles = Filters().apply(_load_titles(spark, data_dir))
    exploded = catalog.title_genres(
        dated_titles.withColumn("genres", array_distinct("genres"))
    )
    rating_counts = distributions.rating_counts(exploded, ["genre"])
    return distributions.rating_density(
        rating_counts, ["genre"], cells_per_bandwidth=32
    ).drop("scaled")


def kpis_per_filter_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs and media type counts for each filter combination."""
    return choices.kpis(
        _load_titles(spark, data_dir), load(spark, data_dir, "filter_choices")
    )


def top_titles_per_filter_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-rated titles for each filter combination."""
    return choices.top_titles(
        _load_titles(spark, data_dir), load(spark, data_dir, "filter_choices")
    )


def top_genres_per_filter_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five genres by count and by rating for each filter combination."""
    return choices.top_genres(
        _load_titles(spark, data_dir), load(spark, data_dir, "filter_choices")
    )


def histograms_per_filter_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating histogram for each filter combination."""
    filter_choices = load(spark, data_dir, "filter_choices")
    bins = choices.rating_histograms(_load_titles(spark, data_dir), filter_choices)
    return bins.select("choice_id", "bin", "lower_edge", "titles")


def _load_genre_lookup(spark: SparkSession, data_dir: str) -> GenreLookup:
    return GenreLookup(load(spark, data_dir, "genre_names"))


def _load_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.analysis_view(
        load(spark, data_dir, "media"), _load_genre_lookup(spark, data_dir)
    )


def _load_dated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load titles with the default filters applied, for metrics that need no genre names."""
    return Filters().apply(catalog.with_release_year(load(spark, data_dir, "media")))
