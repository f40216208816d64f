"""Histograms and kernel density estimates.

Ratings are first aggregated into a frequency table, with one row per distinct rating and its
``titles`` count. Ranges, bins and kernels are computed from it, so the titles are scanned once.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from cinelake.operators.frames import union_all, with_summary

RATING_BINS = 15
DENSITY_POINTS = 200
NEGLIGIBLE_DENSITY = 1e-12
# Beyond this many bandwidths, a Gaussian kernel is below 1e-31 of its peak.
KERNEL_CUTOFF = 12


def rating_counts(titles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    rated = titles.filter(col("rating").isNotNull())
    return rated.groupBy(*by, "rating").agg(count("*").alias("titles"))


def rating_histogram(
    counts: DataFrame, bins: int = RATING_BINS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute an equal-width histogram over each group's range, including empty bins.

    The last bin includes its upper edge. If all ratings are equal, the range is padded by 0.5 on
    each side.
    """
    low = col("low")
    high = col("high")
    rating = col("rating")
    bounds = _group_bounds(counts, "rating", by)
    bin_index = least(floor((rating - low) / (high - low) * bins), lit(bins - 1))
    binned = with_summary(counts, bounds, by).withColumn(
        "bin", when(low == high, bins // 2).otherwise(bin_index).cast("int")
    )
    all_bins = bounds.withColumns(
        {"bin": _explode_range(0, bins - 1), "titles": lit(0)}
    )
    padding = when(low == high, 0.5).otherwise(0.0)
    start = low - padding
    width = (high + padding) - (low - padding)
    return (
        union_all([binned, all_bins])
        .groupBy(*by, "bin", "low", "high")
        .agg(
            (start + width * col("bin") / bins).alias("lower_edge"),
            (start + width * (col("bin") + 1) / bins).alias("upper_edge"),
            F.sum("titles").alias("titles"),
            _mean_rating().alias("avg_rating"),
        )
        .drop("low", "high")
    )


def year_histogram(titles: DataFrame) -> DataFrame:
    """Compute one-year bins from the first to the last release year, including empty bins.

    The last bin includes its upper edge, so it covers the last two years. If there is only one
    year, it gets a single bin.
    """
    year_totals = (
        titles.filter(col("release_year").isNotNull())
        .groupBy("release_year")
        .agg(
            count("*").alias("titles"),
            count("rating").alias("rated"),
            F.sum("rating").alias("rating_sum"),
        )
    )
    bounds = _group_bounds(year_totals, "release_year")
    last_bin = greatest("low", col("high") - 1)
    binned = with_summary(year_totals, bounds).withColumn(
        "bin_year", least("release_year", last_bin)
    )
    all_bins = bounds.withColumns(
        {"bin_year": _explode_range(col("low"), last_bin), "titles": lit(0)}
    )
    return (
        union_all([binned, all_bins])
        .groupBy("bin_year")
        .agg(
            F.sum("titles").alias("titles"),
            try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
        )
    )


def rating_density(
    counts: DataFrame,
    by: Sequence[str] = (),
    num_points: int = DENSITY_POINTS,
    bins: int = RATING_BINS,
    cells_per_bandwidth: int | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on an even grid over each group's range.

    The bandwidth follows Scott's rule, and ``scaled`` is the density scaled to overlay a histogram
    with ``bins`` bins. Groups whose ratings are all equal are omitted. If ``cells_per_bandwidth``
    is set, ratings are first bucketed at that resolution and replaced by the bucket mean, which
    bounds the work per group; 32 keeps the error below 1% of the curve's peak.
    """
    low = col("low")
    high = col("high")
    total = col("total")
    rating = col("rating")
    bandwidth = col("bandwidth")
    point = col("point")
    bounds = _group_bounds(counts, "rating", by, _mean_rating().alias("mean")).filter(
        high > low
    )
    variance = F.sum(col("titles") * (rating - col("mean")) ** 2) / (total - 1)
    kde_params = (
        with_summary(counts, bounds, by)
        .groupBy(*by, "low", "high", "total")
        .agg((sqrt(variance) * total**-0.2).alias("bandwidth"))
        .filter(bandwidth > 0)
    )
    kernels = with_summary(counts, kde_params, by)
    if cells_per_bandwidth:
        cell = floor((rating - low) / bandwidth * cells_per_bandwidth).alias("cell")
        kernels = kernels.groupBy(*kde_params.columns, cell).agg(
            _mean_rating().alias("rating"), F.sum("titles").alias("titles")
        )

    spacing = (high - low) / (num_points - 1)
    centre = (rating - low) / spacing
    radius = KERNEL_CUTOFF * bandwidth / spacing
    first_point = greatest(floor(centre - radius), lit(0)).cast("int")
    last_point = least(ceil(centre + radius), lit(num_points - 1)).cast("int")
    grid_rating = low + (high - low) * point / (num_points - 1)
    weights = kernels.withColumn(
        "point", _explode_range(first_point, last_point)
    ).withColumn(
        "weight", col("titles") * exp(-(((grid_rating - rating) / bandwidth) ** 2) / 2)
    )
    grid = kde_params.withColumns(
        {"point": _explode_range(0, num_points - 1), "weight": lit(0.0)}
    )
    estimate = col("weight") / (total * bandwidth * math.sqrt(2 * math.pi))
    density = when(estimate < NEGLIGIBLE_DENSITY, 0.0).otherwise(estimate)
    return (
        union_all([weights, grid])
        .filter(bandwidth.isNotNull())
        .groupBy(*kde_params.columns, "point")
        .agg(F.sum("weight").alias("weight"))
        .select(
            *by,
            "point",
            total.alias("titles"),
            grid_rating.alias("rating"),
            density.alias("density"),
            (density * total * (high - low) / bins).alias("scaled"),
        )
    )


def _group_bounds(
    counts: DataFrame, column: str, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute ``low``, ``high`` and ``total`` titles per group. Empty input yields no rows."""
    return (
        counts.groupBy(*by)
        .agg(
            F.min(column).alias("low"),
            F.max(column).alias("high"),
            F.sum("titles").alias("total"),
            *extra_aggs,
        )
        .filter(col("total") > 0)
    )


def _mean_rating() -> Column:
    return try_divide(F.sum(col("rating") * col("titles")), F.sum("titles"))


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))
