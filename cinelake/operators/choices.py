"""Compute dashboard panels for a whole table of filter settings at once.

A *choice* is a row of ``choice_id``, ``min_rating``, ``genres``, ``year_from`` and ``year_to``.
To avoid joining every title to the choices, each panel pre-aggregates titles into *cells*, groups
whose titles all match the same choices. The cells are then joined on genre and decade.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from cinelake.feeds import MOVIES, SHOWS
from cinelake.operators import catalog
from cinelake.operators.dimensions import join_dimension
from cinelake.operators.distributions import RATING_BINS, rating_histogram

MAX_RATING_BANDS = 10_000
_ANY_DECADE = -1
# Years are clamped to this range, so a choice has at most 14 decade join keys.
_DECADE_YEARS = (1900, 2030)


def kpis(
    titles: DataFrame, choices: DataFrame, max_bands: int = MAX_RATING_BANDS
) -> DataFrame:
    """Compute the KPIs and media type counts for every choice, including those with no matches."""
    count_cols = ["titles", "movies", "shows"]
    cells = (
        _with_rating_band(titles, choices, max_bands)
        .groupBy(_genre_set(), "release_year", "band")
        .agg(
            *_cell_totals(),
            count_if(col("type") == MOVIES.media_type).alias("movies"),
            count_if(col("type") == SHOWS.media_type).alias("shows"),
        )
    )
    return (
        match_choices(cells, choices)
        .unionByName(choices.select("choice_id"), allowMissingColumns=True)
        .groupBy("choice_id")
        .agg(
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols],
            catalog.weighted_mean_rating().alias("avg_rating"),
            *catalog.year_span(),
        )
    )


def top_titles(
    titles: DataFrame, choices: DataFrame, k: int = catalog.TOP_N
) -> DataFrame:
    """Return the top ``k`` titles by rating for every choice.

    A choice selects whole genres and years, and its minimum rating only truncates the ranking.
    Only the top ``k`` titles per genre and year can therefore qualify, so only those are joined.
    Titles without a genre are treated as one additional genre.
    """
    columns = ["id", "title", "rating", "genres", "release_year"]
    exploded = titles.select(
        *columns, explode_outer(array_distinct("genres")).alias("genre")
    )
    candidates = catalog.top_titles(exploded, k, ["release_year", "genre"]).select(
        *columns
    )
    ranked = catalog.top_titles(
        match_choices(candidates.distinct(), choices), k, ["choice_id"]
    )
    return ranked.select("choice_id", "rank", "id", "title", "rating")


def top_genres(
    titles: DataFrame, choices: DataFrame, k: int = catalog.TOP_N
) -> DataFrame:
    """Compute each choice's 'count' and 'rating' panels over all genres of its matching titles."""
    cells = (
        _with_rating_band(titles, choices, MAX_RATING_BANDS)
        .groupBy(sort_array("genres").alias("genres"), "release_year", "band")
        .agg(*_cell_totals())
    )
    totals = (
        match_choices(cells, choices)
        .select("choice_id", "titles", "rating_sum", explode("genres").alias("genre"))
        .groupBy("choice_id", "genre")
        .agg(
            F.sum("titles").alias("titles"),
            catalog.weighted_mean_rating().alias("avg_rating"),
        )
    )
    return catalog.genre_panels(totals, k, ["choice_id"]).select(
        "choice_id", "panel", "rank", "genre", "titles", "avg_rating"
    )


def rating_histograms(
    titles: DataFrame, choices: DataFrame, bins: int = RATING_BINS
) -> DataFrame:
    """Compute a rating histogram for each choice with matches, binned over its own range."""
    cells = titles.groupBy(_genre_set(), "release_year", "rating").agg(
        count("*").alias("titles")
    )
    matched = match_choices(cells, choices)
    counts = matched.groupBy("choice_id", "rating").agg(F.sum("titles").alias("titles"))
    return rating_histogram(counts, bins, ["choice_id"])


def match_choices(cells: DataFrame, choices: DataFrame) -> DataFrame:
    """Join each row to the ``choice_id`` of every choice whose filters it satisfies.

    ``cells`` needs ``genres``, ``release_year`` and ``rating``. A choice with no genres or a
    missing year bound gets a wildcard join key, which is also emitted for every row.
    """
    first_year = col("year_from")
    last_year = col("year_to")
    decades = coalesce(
        sequence(_decade(first_year), _decade(last_year)), lit([_ANY_DECADE])
    )
    keyed_choices = (
        choices.withColumnRenamed("genres", "selected")
        .withColumn("wanted_genre", explode_outer(array_distinct("selected")))
        .filter(col("wanted_genre").isNotNull() | (size("selected") == 0))
        .withColumn("wanted_decade", explode(decades))
        .withColumn(
            "before", F.filter("selected", lambda genre: genre < col("wanted_genre"))
        )
    )
    genre_keys = array_append(array_distinct("genres"), lit(None).cast("string"))
    decade_keys = array(lit(_ANY_DECADE), _decade(col("release_year")))
    keyed_cells = cells.withColumn("genre_key", explode(genre_keys)).withColumn(
        "decade_key", explode(decade_keys)
    )
    in_year_range = col("release_year").between(first_year, last_year)
    conditions = [
        col("genre_key").eqNullSafe(col("wanted_genre")),
        col("decade_key") == col("wanted_decade"),
        col("rating") >= col("min_rating"),
        (col("wanted_decade") == _ANY_DECADE) | in_year_range,
        # To avoid duplicates, a row with several selected genres matches only on the first.
        ~arrays_overlap("before", "genres"),
    ]
    matched = join_dimension(
        keyed_cells, keyed_choices, conditions, ["genres", "release_year", "rating"]
    )
    return matched.select("choice_id", *cells.columns)


def _with_rating_band(
    titles: DataFrame, choices: DataFrame, max_bands: int
) -> DataFrame:
    """Bucket ratings so that all ratings in a ``band`` meet the same ``min_rating`` thresholds."""
    cutoffs = {
        row.min_rating
        for row in choices.select("min_rating").distinct().head(max_bands + 1)
    }
    if len(cutoffs) > max_bands:
        return titles.withColumn("band", col("rating"))
    splits = sorted({-math.inf, 0.0, math.inf, *filter(math.isfinite, cutoffs)})
    bucketizer = Bucketizer(
        splits=splits, inputCol="rating", outputCol="band", handleInvalid="keep"
    )
    return bucketizer.transform(titles)


def _cell_totals() -> list[Column]:
    """Return a cell's aggregates, including a representative rating for the rating filter."""
    return [
        count("*").alias("titles"),
        F.sum("rating").alias("rating_sum"),
        F.min("rating").alias("rating"),
    ]


def _genre_set() -> Column:
    return sort_array(array_distinct("genres")).alias("genres")


def _decade(year: Column) -> Column:
    first, last = _DECADE_YEARS
    return floor(when(year < first, first).when(year > last, last).otherwise(year) / 10)
