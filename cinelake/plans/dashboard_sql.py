"""DuckDB reference SQL for the exact (non-approximate) ``dashboard`` queries."""

from cinelake.plans.shared_sql import (
    LOOKUP,
    top_genres_by_rating,
    parse_date,
    genre_names,
)

TITLES = f"""{LOOKUP},
titles AS MATERIALIZED (
    SELECT id, title, type, source, {parse_date("release_date")} AS day, year(day)::INT AS release_year,
        {genre_names("genres")} AS names, rating, runtime
    FROM media, lookup),
dated AS (SELECT * FROM titles WHERE day IS NOT NULL)"""

_MATCHES = """matches AS MATERIALIZED (
    SELECT choice_id, titles.* FROM titles, filter_choices
    WHERE rating >= min_rating AND (len(genres) = 0 OR list_has_any(genres, names))
        AND (year_from IS NULL OR year_to IS NULL OR release_year BETWEEN year_from AND year_to))"""

_KPI_AGGREGATES = """count(id) AS titles, coalesce(avg(rating), 0) AS avg_rating,
    min(release_year) AS first_year, max(release_year) AS last_year"""

_TOP_TITLES = """SELECT row_number() OVER (ORDER BY rating DESC, id)::INT AS rank,
    id, title, type, rating
FROM dated QUALIFY rank <= 5"""

_TOP_GENRES_BY_COUNT = """SELECT row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS rank,
    genre, count(*) AS titles
FROM (SELECT unnest(names) AS genre FROM dated) GROUP BY genre QUALIFY rank <= 5"""


def _histograms(relation: str) -> str:
    """Build CTEs defining ``histograms``: 15 rating bins per ``choice_id`` in ``relation``."""
    return f"""ranges AS (
    SELECT choice_id, min(rating) - if(min(rating) = max(rating), 0.5, 0) AS lo,
        max(rating) + if(min(rating) = max(rating), 0.5, 0) AS hi
    FROM {relation} GROUP BY choice_id),
histograms AS (
    SELECT choice_id, bin, lo + (hi - lo) * bin / 15 AS lower_edge,
        lo + (hi - lo) * (bin + 1) / 15 AS upper_edge, count(rating) AS titles,
        avg(rating) AS avg_rating
    FROM (SELECT *, unnest(range(15))::INT AS bin FROM ranges)
    LEFT JOIN (SELECT choice_id, rating,
                   least(14, floor((rating - lo) / (hi - lo) * 15))::INT AS bin
               FROM {relation} JOIN ranges USING (choice_id)) USING (choice_id, bin)
    GROUP BY choice_id, bin, lo, hi)"""


_ONE_HISTOGRAM = _histograms("(SELECT 0 AS choice_id, rating FROM dated)")

DASHBOARD_PANELS = f"""WITH {TITLES}, {_ONE_HISTOGRAM}
SELECT 'total' AS panel, 'all' AS item, count(*) AS titles, coalesce(avg(rating), 0) AS avg_rating
FROM dated
UNION ALL SELECT 'year', release_year::VARCHAR, count(*), avg(rating) FROM dated GROUP BY ALL
UNION ALL SELECT 'type', type, count(*), avg(rating) FROM dated GROUP BY ALL
UNION ALL SELECT 'rating_bin', bin::VARCHAR, titles, avg_rating FROM histograms
UNION ALL SELECT 'top_title', id, 1, rating FROM ({_TOP_TITLES})
UNION ALL SELECT 'top_genre_count', genre, count(*), avg(rating)
    FROM (SELECT unnest(names) AS genre, rating FROM dated)
    SEMI JOIN ({_TOP_GENRES_BY_COUNT}) USING (genre) GROUP BY ALL
UNION ALL SELECT 'top_genre_rating', genre, titles, avg_rating FROM ({top_genres_by_rating("dated")})
"""

BUILD_ANALYTICS_TABLE = f"""WITH {TITLES}
SELECT id, title, type, source, day AS release_date, release_year, names AS genres, rating, runtime
FROM titles
"""

DASHBOARD_CUBE = f"""WITH {TITLES},
levels AS (SELECT unnest(['all', 'type', 'year', 'genre', 'type+year', 'type+genre', 'year+genre',
    'type+year+genre']) AS level),
members AS (
    SELECT DISTINCT id, rating, level, if(level LIKE '%type%', type, NULL) AS type,
        if(level LIKE '%year%', release_year, NULL) AS release_year,
        unnest(if(level LIKE '%genre%', list_filter(names, lambda n: n <> ''), [NULL])) AS genre
    FROM dated, levels)
SELECT level, type, release_year, genre, count(*) AS titles, avg(rating) AS avg_rating
FROM members GROUP BY ALL
"""

FILTER_TITLES = f"""WITH {TITLES}
SELECT id, title, type, release_year, rating FROM titles
WHERE rating >= 6.5 AND list_has_any(names, ['Drama', 'Comedy'])
    AND release_year BETWEEN 2000 AND 2020
"""

FILTER_BOUNDS = f"""WITH {TITLES}
SELECT min(rating) AS min_rating, 10::DOUBLE AS max_rating, min(release_year) AS first_year,
    max(release_year) AS last_year
FROM titles
"""

GENRE_OPTIONS = f"""WITH {TITLES}
SELECT genre, (row_number() OVER (ORDER BY genre) - 1)::INT AS pos
FROM (SELECT DISTINCT unnest(names) AS genre FROM titles)
"""

EXPLODE_GENRES = f"""WITH {TITLES}
SELECT id, unnest(range(len(kept)))::INT AS pos, unnest(kept) AS genre, type, rating
FROM (SELECT *, list_filter(names, lambda n: n <> '') AS kept FROM titles)
"""

KPI_SUMMARY = f"WITH {TITLES} SELECT {_KPI_AGGREGATES} FROM dated"

YEARLY_TITLES_AND_RATING = f"""WITH {TITLES}
SELECT release_year, count(*) AS titles, avg(rating) AS avg_rating FROM dated GROUP BY ALL
"""

TYPE_COUNTS = f"""WITH {TITLES}
SELECT type, count(*) AS titles, avg(rating) AS avg_rating FROM dated GROUP BY ALL
"""

GENRE_COUNTS_AND_RATINGS = f"""WITH {TITLES}
SELECT genre, count(*) AS titles, avg(rating) AS avg_rating,
    row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS count_rank,
    row_number() OVER (ORDER BY round(avg(rating), 6) DESC, genre)::INT AS rating_rank
FROM (SELECT unnest(names) AS genre, rating FROM titles) GROUP BY genre
"""

RATING_HISTOGRAM = f"""WITH {TITLES}, {_ONE_HISTOGRAM}
SELECT bin, lower_edge, upper_edge, titles FROM histograms
"""

YEAR_HISTOGRAM = f"""WITH {TITLES},
years AS (
    SELECT min(release_year) AS lo, greatest(min(release_year), max(release_year) - 1) AS hi
    FROM dated)
SELECT bin_year, count(id) AS titles
FROM (SELECT hi, unnest(range(lo, hi + 1))::INT AS bin_year FROM years)
LEFT JOIN dated ON least(release_year, hi) = bin_year
GROUP BY bin_year
"""

RATING_DENSITY = f"""WITH {TITLES},
shape AS (
    SELECT count(*) AS n, min(rating) AS lo, max(rating) AS hi,
        stddev_samp(rating) * pow(count(*), -0.2) AS h
    FROM dated),
grid AS (
    SELECT *, lo + (hi - lo) * point / 199 AS x FROM shape, range(200) points(point) WHERE hi > lo),
curve AS (
    SELECT point, x, n, lo, hi,
        sum(exp(-pow((x - rating) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS height
    FROM grid, dated GROUP BY point, x, n, lo, hi, h)
SELECT point::INT AS point, x AS rating, if(height < 1e-12, 0, height) AS density,
    density * n * (hi - lo) / 15 AS scaled
FROM curve
"""

TOP_TITLES = f"WITH {TITLES} {_TOP_TITLES}"

TOP_GENRES_BY_COUNT = f"WITH {TITLES} {_TOP_GENRES_BY_COUNT}"

TOP_GENRES_BY_RATING = f"WITH {TITLES} {top_genres_by_rating('dated')}"

RATING_SLIDER_SWEEP = f"""WITH {TITLES}
SELECT step::INT AS step, step / 10 AS min_rating, {_KPI_AGGREGATES}
FROM range(101) steps(step) LEFT JOIN dated ON rating >= step / 10
GROUP BY steps.step
"""

CATALOG_COMPLETENESS = f"""
SELECT type, count(*) AS titles, count(*) FILTER (coalesce(title, '') = '') AS no_title,
    count(*) FILTER (coalesce(summary, '') = '') AS no_summary,
    count(*) FILTER ({parse_date("release_date")} IS NULL) AS undated,
    count(*) FILTER (coalesce(len(genres), 0) = 0) AS no_genres,
    count(*) FILTER (rating = 0) AS unrated, count(*) FILTER (runtime = 0) AS no_runtime,
    avg(rating) AS avg_rating, avg(rating) FILTER (rating <> 0) AS avg_rated
FROM media GROUP BY type
"""

KPIS_PER_FILTER_CHOICE = f"""WITH {TITLES}, {_MATCHES}
SELECT choice_id, count(id) AS titles, count(*) FILTER (type = 'movie') AS movies,
    count(*) FILTER (type = 'tvshow') AS shows, coalesce(avg(rating), 0) AS avg_rating,
    min(release_year) AS first_year, max(release_year) AS last_year
FROM filter_choices LEFT JOIN matches USING (choice_id) GROUP BY choice_id
"""

TOP_TITLES_PER_FILTER_CHOICE = f"""WITH {TITLES}, {_MATCHES}
SELECT choice_id, row_number() OVER (PARTITION BY choice_id ORDER BY rating DESC, id)::INT AS rank,
    id, title, rating
FROM matches QUALIFY rank <= 5
"""

TOP_GENRES_PER_FILTER_CHOICE = f"""WITH {TITLES}, {_MATCHES},
totals AS (
    SELECT choice_id, genre, count(*) AS titles, avg(rating) AS avg_rating
    FROM (SELECT choice_id, unnest(names) AS genre, rating FROM matches) GROUP BY ALL)
SELECT choice_id, 'count' AS panel,
    row_number() OVER (PARTITION BY choice_id ORDER BY titles DESC, genre)::INT AS rank,
    genre, titles, avg_rating
FROM totals QUALIFY rank <= 5
UNION ALL
SELECT choice_id, 'rating',
    row_number() OVER (
        PARTITION BY choice_id ORDER BY round(avg_rating, 6) DESC, genre)::INT AS rank,
    genre, titles, avg_rating
FROM totals WHERE genre <> '' QUALIFY rank <= 5
"""

HISTOGRAMS_PER_FILTER_CHOICE = f"""WITH {TITLES}, {_MATCHES}, {_histograms("matches")}
SELECT choice_id, bin, lower_edge, titles FROM histograms
"""
