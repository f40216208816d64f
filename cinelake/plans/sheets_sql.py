"""DuckDB reference SQL for the ``sheets`` queries."""

from cinelake.plans.shared_sql import (
    LOOKUP,
    split_on_commas,
    parse_date,
    parse_list_literal,
    movie_genres,
    parse_report_genres,
    strip,
    parse_training_genres,
)

_RESOLVED = f"""{LOOKUP}, resolved AS (
    SELECT media.* REPLACE (
        CASE WHEN coalesce(len(genres), 0) = 0 THEN ['Unknown']
            WHEN source = 'tmdb' THEN {movie_genres("genres")}
            ELSE list_filter(genres, lambda g: g IS NOT NULL) END AS genres)
    FROM media, lookup)"""

RESOLVE_GENRES = f"""WITH {_RESOLVED}
SELECT id, genres, coalesce(genres[1], 'Unknown') AS primary_genre FROM resolved
"""

EXPORT_TRAINING_CSV = f"""WITH {_RESOLVED}
SELECT store_id, id, nullif(title, '') AS title, type, nullif(release_date, '') AS release_date,
    nullif(array_to_string(genres, ', '), '') AS genres, rating, nullif(summary, '') AS summary,
    runtime, source
FROM resolved
"""

UNMAPPED_GENRE_IDS = """
SELECT genre_code, count(DISTINCT id) AS titles,
    count(DISTINCT id) FILTER (genre_code = codes[1]) AS as_primary, min(id) AS first_id
FROM (SELECT id, codes, unnest(codes) AS genre_code
      FROM (SELECT id, list_filter(genres, lambda g: regexp_full_match(g, '[0-9]+')) AS codes
            FROM media WHERE source = 'tmdb'))
ANTI JOIN genre_names ON genre_id = try_cast(genre_code AS BIGINT)
GROUP BY genre_code
"""

PARSE_GENRE_TEXT = f"""
SELECT genres, titles, {split_on_commas("genres")} AS dashboard, {parse_report_genres("genres")} AS report,
    {parse_training_genres("genres")} AS training
FROM (SELECT genres, count(*) AS titles FROM title_sheet WHERE genres IS NOT NULL GROUP BY genres)
"""

CLEAN_SHEET_GENRES = f"""WITH {LOOKUP}
SELECT id, raw_genres,
    CASE WHEN coalesce(raw_genres, '') = '' THEN 'Unknown' WHEN items IS NULL THEN raw_genres
        ELSE coalesce(
            array_to_string(if(source = 'tmdb', {movie_genres("items")}, items), ', '), '')
    END AS genres
FROM (SELECT id, source, genres AS raw_genres, {parse_list_literal(strip("genres"))} AS items
      FROM title_sheet), lookup
"""

STORY_REPORT = f"""
WITH dated AS (SELECT year({parse_date("release_date")}) AS year, rating FROM title_sheet),
years AS (SELECT min(year) AS lo, greatest(min(year), max(year) - 1) AS hi FROM dated),
binned AS (
    SELECT rating, if(lo = hi, 10, least(19, floor((rating - lo) / (hi - lo) * 20))) AS bin
    FROM title_sheet, (SELECT min(rating) AS lo, max(rating) AS hi FROM title_sheet)
    WHERE rating IS NOT NULL)
SELECT 'year_bin' AS section, bin::VARCHAR AS item, count(year) AS titles, avg(rating) AS avg_rating
FROM (SELECT unnest(range(lo, hi + 1)) AS bin FROM years)
LEFT JOIN (SELECT *, least(year, hi) AS bin FROM dated, years WHERE year IS NOT NULL) USING (bin)
GROUP BY bin
UNION ALL
SELECT 'rating_bin', bins.bin::VARCHAR, count(rating), avg(rating)
FROM range(20) bins(bin) LEFT JOIN binned ON binned.bin = bins.bin
WHERE EXISTS (FROM binned) GROUP BY bins.bin
UNION ALL
SELECT 'type', type, count(*), avg(rating) FROM title_sheet WHERE type IS NOT NULL GROUP BY type
UNION ALL
SELECT 'genre', genre, count(*), avg(rating)
FROM (SELECT unnest({parse_report_genres("genres")}) AS genre, rating FROM title_sheet) GROUP BY genre
"""
