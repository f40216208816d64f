"""Catalogue metrics and aggregations.

Most operators here take *titles*: media rows with a ``release_year`` and, where genres matter,
genre names. ``analysis_view`` derives both, and the stored analytics table already has them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    array_size,
    arrays_overlap,
    arrays_zip,
    asc,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    grouping,
    inline,
    least,
    lit,
    nullifzero,
    percentile_approx,
    posexplode,
    rint,
    sequence,
    try_divide,
    when,
)

from cinelake.functions.dates import exact_date
from cinelake.operators.frames import compute_once, top_k_rows
from cinelake.operators.genres import GenreLookup
from cinelake.operators.ordering import with_row_numbers

TOP_N = 5
MAX_RATING = 10.0
STEPS_PER_POINT = 10
ALL_YEARS = (1, 9999)
# Round means before ranking so that floating-point summation order cannot break ties.
RANK_DECIMALS = 6

ANALYSIS_COLUMNS = (
    "id title type source release_date release_year genres rating runtime".split()
)


@dataclass(frozen=True)
class Filters:
    """The dashboard's three filters. Any year range, even the default, excludes undated titles."""

    min_rating: float | None = None
    genres: Sequence[str] = ()
    years: tuple[int, int] | None = ALL_YEARS

    def apply(self, titles: DataFrame) -> DataFrame:
        return titles.filter(self.test())

    def test(self) -> Column:
        """Build a predicate that is true for matching titles and false or null otherwise."""
        predicate = lit(True)
        if self.min_rating is not None:
            predicate &= col("rating") >= self.min_rating
        if self.years is not None:
            predicate &= col("release_year").between(*self.years)
        if self.genres:
            predicate &= arrays_overlap("genres", lit(list(self.genres)))
        return predicate

    def narrow(self, media: DataFrame) -> DataFrame:
        """Filter media by year range on the raw date string, which allows predicate pushdown."""
        if self.years is None:
            return media
        first, last = (min(max(year, 0), 9999) for year in self.years)
        return media.filter(
            col("release_date").between(f"{first:04d}", f"{last:04d}-12-31")
        )


def with_release_year(media: DataFrame) -> DataFrame:
    """Parse ``release_date`` and add ``release_year``. Both are null for an undated title."""
    parsed = compute_once(media, "release_date", exact_date(col("release_date")))
    return parsed.withColumn("release_year", F.year("release_date"))


def analysis_view(media: DataFrame, lookup: GenreLookup) -> DataFrame:
    return lookup.for_analysis(with_release_year(media)).select(*ANALYSIS_COLUMNS)


def count_and_mean() -> list[Column]:
    return [count("*").alias("titles"), avg("rating").alias("avg_rating")]


def year_span() -> list[Column]:
    return [
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
    ]


def compute_kpis(titles: DataFrame) -> DataFrame:
    """Return the KPIs as one row. Unrated titles are included with their stored rating of 0."""
    return titles.agg(*count_and_mean(), *year_span()).fillna({"avg_rating": 0.0})


def slider_ranges(titles: DataFrame) -> DataFrame:
    return titles.agg(
        F.min("rating").alias("min_rating"),
        lit(MAX_RATING).alias("max_rating"),
        *year_span(),
    )


def aggregate_by(titles: DataFrame, column: str) -> DataFrame:
    """Compute ``titles`` and ``avg_rating`` for each non-null value of ``column``."""
    return titles.filter(col(column).isNotNull()).groupBy(column).agg(*count_and_mean())


def title_genres(titles: DataFrame) -> DataFrame:
    """Explode each title's non-empty genre names, with ``pos`` as the index among them."""
    return titles.select(
        "*", posexplode(array_remove("genres", "")).alias("pos", "genre")
    )


def genre_totals(titles: DataFrame) -> DataFrame:
    """Aggregate titles by genre, including ''. A title counts towards each of its genres."""
    # A plain explode makes Catalyst infer a filter on the array, repeating the genre lookup.
    return aggregate_by(
        titles.select(explode_outer("genres").alias("genre"), "rating"), "genre"
    )


def genre_options(totals: DataFrame) -> DataFrame:
    """Return the distinct genre names, numbered from 0 in code point order."""
    return with_row_numbers(
        totals.select("genre").distinct(), {"pos": [asc("genre")]}, start=0
    )


def genre_ranks(totals: DataFrame) -> DataFrame:
    return with_row_numbers(
        totals, {"count_rank": _order_by_count(), "rating_rank": _order_by_avg_rating()}
    )


def top_titles(titles: DataFrame, k: int = TOP_N, by: Sequence[str] = ()) -> DataFrame:
    return top_k_rows(titles, [desc("rating"), asc("id")], k, by)


def commonest_genres(
    totals: DataFrame, k: int = TOP_N, by: Sequence[str] = ()
) -> DataFrame:
    return top_k_rows(totals, _order_by_count(), k, by)


def best_rated_genres(
    totals: DataFrame, k: int = TOP_N, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` genres by mean rating, excluding '', with no minimum title count."""
    return top_k_rows(totals.filter(col("genre") != ""), _order_by_avg_rating(), k, by)


def genre_panels(
    totals: DataFrame, k: int = TOP_N, by: Sequence[str] = ()
) -> DataFrame:
    """Rank the top genres by count and rating in one pass, as ``panel`` 'count' and 'rating'."""
    is_count_panel = col("panel") == "count"
    panel_rows = totals.withColumn("panel", explode(lit(["count", "rating"]))).filter(
        is_count_panel | (col("genre") != "")
    )
    score = when(is_count_panel, col("titles")).otherwise(
        F.round("avg_rating", RANK_DECIMALS)
    )
    return top_k_rows(panel_rows, [score.desc(), asc("genre")], k, [*by, "panel"])


def build_cube(titles: DataFrame) -> DataFrame:
    """Compute distinct title counts and mean ratings for all combinations of type, year and genre.

    Each title is exploded into one row per distinct genre plus one with a null genre. It appears
    at most once per genre value, so plain sums can replace a distinct count.
    """
    genres = array_distinct(array_remove("genres", ""))
    cells = (
        titles.withColumn(
            "genre", explode(array_append(genres, lit(None).cast("string")))
        )
        .groupBy("genre", "type", "release_year")
        .agg(count("*").alias("titles"), F.sum("rating").alias("rating_sum"))
    )
    level_name = concat_ws(
        "+",
        when(grouping("type") == 0, "type"),
        when(grouping("release_year") == 0, "year"),
        when(col("genre").isNotNull(), "genre"),
    )
    dimensions = ["genre", "type", "release_year"]
    grouping_sets = [
        ["genre"],
        ["genre", "type"],
        ["genre", "release_year"],
        dimensions,
    ]
    return (
        cells.groupingSets(grouping_sets, *dimensions)
        .agg(
            when(level_name == "", "all").otherwise(level_name).alias("level"),
            F.sum("titles").alias("titles"),
            (F.sum("rating_sum") / F.sum("titles")).alias("avg_rating"),
        )
        .select("level", "type", "release_year", "genre", "titles", "avg_rating")
    )


def slider_sweep(titles: DataFrame) -> DataFrame:
    """Compute the KPIs at every step of the minimum-rating slider.

    Titles are pre-aggregated by the highest step they satisfy, so only those few partial
    aggregates are exploded to the lower steps.
    """
    last_step = int(MAX_RATING * STEPS_PER_POINT)
    nearest_step = rint(least("rating", lit(MAX_RATING)) * STEPS_PER_POINT)
    highest_step = nearest_step - (nearest_step / STEPS_PER_POINT > col("rating")).cast(
        "int"
    )
    partial_totals = (
        titles.filter(col("rating") >= 0)
        .groupBy(highest_step.cast("int").alias("highest"))
        .agg(
            count("*").alias("titles"),
            F.sum("rating").alias("rating_sum"),
            *year_span(),
        )
        .withColumn("step", explode(sequence(lit(0), "highest")))
    )
    all_steps = titles.sparkSession.range(0, last_step + 1, numPartitions=1).select(
        col("id").cast("int").alias("step"), lit(0).alias("titles")
    )
    return (
        partial_totals.unionByName(all_steps, allowMissingColumns=True)
        .groupBy("step", (col("step") / STEPS_PER_POINT).alias("min_rating"))
        .agg(
            F.sum("titles").alias("titles"),
            weighted_mean_rating().alias("avg_rating"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
    )


def weighted_mean_rating() -> Column:
    """Compute the mean rating from partial ``rating_sum`` and ``titles``, or 0 with no titles."""
    return coalesce(try_divide(F.sum("rating_sum"), F.sum("titles")), lit(0.0))


def completeness(media: DataFrame) -> DataFrame:
    """Count the titles with a missing or default value in each field, per media type."""
    missing_checks = {
        "no_title": coalesce("title", lit("")) == "",
        "no_summary": coalesce("summary", lit("")) == "",
        "undated": exact_date(col("release_date")).isNull(),
        "no_genres": coalesce(array_size("genres"), lit(0)) == 0,
        "unrated": col("rating") == 0,
        "no_runtime": col("runtime") == 0,
    }
    return media.groupBy("type").agg(
        count("*").alias("titles"),
        *[
            count_if(condition).alias(name)
            for name, condition in missing_checks.items()
        ],
        avg("rating").alias("avg_rating"),
        avg(nullifzero("rating")).alias("avg_rated"),
    )


def rating_quantiles(
    titles: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1_000,
) -> DataFrame:
    """Approximate rating percentiles per genre, with relative rank error up to ``1 / accuracy``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        title_genres(titles)
        .groupBy("genre")
        .agg(
            count("*").alias("titles"),
            lit(list(percentiles)).alias("percent"),
            percentile_approx("rating", quantiles, accuracy).alias("rating"),
        )
        .select("genre", "titles", inline(arrays_zip("percent", "rating")))
        .select("genre", "percent", "titles", "rating")
    )


def _order_by_count() -> list[Column]:
    return [desc("titles"), asc("genre")]


def _order_by_avg_rating() -> list[Column]:
    return [F.round("avg_rating", RANK_DECIMALS).desc(), asc("genre")]
