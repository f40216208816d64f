"""Check that approximate queries match exact results within their documented error bounds."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct, timestamp_seconds, to_json, when

from cinelake.operators import traffic
from cinelake.operators.distributions import rating_density, rating_counts
from cinelake.plans import dashboard, topic
from cinelake.plans.dashboard_sql import TITLES
from cinelake.plans.shared_sql import MESSAGES
from tests.support import make_df, query_duckdb


def query_accepted_messages(data_dir, select_sql):
    return query_duckdb(data_dir, f"WITH {MESSAGES} {select_sql}")


def assert_percentile(estimate, values, percent, tolerance):
    sorted_values = np.sort(values)
    ranks = np.flatnonzero(sorted_values == estimate) + 1
    assert (
        np.abs(ranks - len(sorted_values) * percent / 100).min()
        <= tolerance * len(sorted_values) + 1
    )


def assert_density(curve, ratings):
    ratings = np.array(ratings)
    grid = np.linspace(ratings.min(), ratings.max(), 200)
    bandwidth = ratings.std(ddof=1) * len(ratings) ** -0.2
    exact_density = np.array(
        [np.exp(-(((x - ratings) / bandwidth) ** 2) / 2).mean() for x in grid]
    )
    exact_density /= bandwidth * np.sqrt(2 * np.pi)
    curve = sorted(curve, key=lambda row: row.point)
    assert {row.titles for row in curve} == {len(ratings)}
    assert [row.rating for row in curve] == pytest.approx(grid)
    assert [row.density for row in curve] == pytest.approx(
        exact_density, abs=0.01 * exact_density.max()
    )


def test_approx_distinct_titles(spark, data_dir):
    exact_counts = query_accepted_messages(
        data_dir,
        """SELECT source, day, count(*) FILTER (sent_at::DATE = day),
            count(DISTINCT id) FILTER (sent_at::DATE = day), count(DISTINCT id)
        FROM accepted
        JOIN (SELECT DISTINCT source, sent_at::DATE AS day FROM accepted) USING (source)
        WHERE sent_at::DATE <= day GROUP BY source, day ORDER BY source, day""",
    )
    estimates = sorted(topic.approx_distinct_titles(spark, data_dir).collect())
    for actual, expected in zip(estimates, exact_counts, strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=3)


def test_approx_hot_titles(spark, data_dir):
    exact_counts = dict(
        query_accepted_messages(
            data_dir, "SELECT (source, id), count(*) FROM accepted GROUP BY ALL"
        )
    )
    total = sum(exact_counts.values())
    estimates = {
        row[:2]: row.messages
        for row in topic.approx_hot_titles(spark, data_dir).collect()
    }
    assert estimates.keys() >= {
        title for title, count in exact_counts.items() if count >= total / 100
    }
    for title, estimate in estimates.items():
        assert exact_counts[title] >= total / 200
        assert abs(estimate - exact_counts[title]) <= total / 200


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    row_id = col("id")
    raw_id = when(row_id % 100 == 0, -1).when(row_id % 250 == 1, -2).otherwise(row_id)
    messages_df = spark.range(200_000).select(
        lit(0).alias("msg_partition"),
        row_id.alias("msg_offset"),
        timestamp_seconds(lit(0)).alias("sent_at"),
        to_json(struct(raw_id.alias("id"), lit("tmdb").alias("_source"))).alias(
            "msg_value"
        ),
    )
    [hot_title] = traffic.hot_titles(messages_df).collect()
    assert (hot_title.id, hot_title.messages) == (-1, pytest.approx(2_000, abs=100))
    assert traffic.distinct_titles(messages_df).first().day_titles == pytest.approx(
        197_202, rel=0.05
    )


def test_approx_publish_lag(spark, data_dir):
    lags = dict(
        query_accepted_messages(
            data_dir,
            """SELECT source, list(epoch_us(sent_at) - epoch_us(extracted_at)) FROM accepted
            WHERE extracted_at IS NOT NULL GROUP BY source""",
        )
    )
    estimates = topic.approx_publish_lag(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(product(lags, (50, 90, 99)))
    for row in estimates:
        assert row.messages == len(lags[row.source])
        assert_percentile(row.lag_micros, lags[row.source], row.percent, 0.001)


def test_approx_rating_quantiles(spark, data_dir):
    ratings = dict(
        query_duckdb(
            data_dir,
            f"""WITH {TITLES} SELECT genre, list(rating)
            FROM (SELECT unnest(names) AS genre, rating FROM titles)
            WHERE genre <> '' GROUP BY genre""",
        )
    )
    estimates = dashboard.approx_rating_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        product(ratings, (5, 25, 50, 75, 95))
    )
    for row in estimates:
        assert row.titles == len(ratings[row.genre])
        assert_percentile(row.rating, ratings[row.genre], row.percent, 0.01)


def test_approx_genre_density(spark, data_dir):
    genre_ratings = query_duckdb(
        data_dir,
        f"""WITH {TITLES} SELECT genre, list(rating)
        FROM (SELECT unnest(list_distinct(names)) AS genre, rating FROM dated)
        WHERE genre <> '' GROUP BY genre HAVING min(rating) < max(rating)""",
    )
    estimates = dashboard.approx_genre_density(spark, data_dir).collect()
    assert len(estimates) == 200 * len(genre_ratings)
    for genre, ratings in genre_ratings:
        assert_density([row for row in estimates if row.genre == genre], ratings)


def test_binned_density_handles_spike_between_grid_points(spark):
    ratings = [0.0, 10.0, *np.random.default_rng(1).normal(5, 0.002, 50_000)]
    counts_df = rating_counts(make_df(spark, zip(ratings), "rating double"))
    assert_density(rating_density(counts_df, cells_per_bandwidth=32).collect(), ratings)
