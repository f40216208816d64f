"""DuckDB reference SQL for the final results of the ``streams`` queries, computed in one batch."""

from cinelake.plans.shared_sql import (
    GENRES,
    LAKE,
    LOOKUP,
    MESSAGES,
    MEDIA_COLUMNS,
    RATING,
    TITLE,
    genre_names,
    parse_timestamp,
    merge_ctes,
    normalize_ctes,
)

_ROUTED = """routed AS (
    SELECT *, CASE WHEN rec IS NULL THEN 'undecodable'
            WHEN coalesce(source NOT IN ('tmdb', 'tvmaze'), true) THEN 'unknown_source'
            WHEN id IS NULL THEN 'no_id' END AS reason,
        CASE WHEN reason IS NOT NULL THEN 'quarantine' WHEN source = 'tmdb' THEN 'movies'
            ELSE 'tv_shows' END AS route
    FROM decoded)"""

INGEST_TOPIC = f"""WITH {MESSAGES}, {LAKE},
versions AS (
    SELECT source, id, rec, seq FROM accepted UNION ALL SELECT source, id, rec, 0 FROM lake),
{merge_ctes("versions")}
SELECT source, id, coalesce(list_sort(json_keys(rec)), []) AS fields, {TITLE} AS title,
    {RATING} AS rating, {parse_timestamp("rec ->> '$._extracted_at'")} AS extracted_at
FROM (SELECT DISTINCT source, id FROM versions) LEFT JOIN merged USING (source, id)
"""

INGEST_WITH_ACKS = f"""WITH {MESSAGES}
SELECT id, 'processed' AS status, count(*) AS acks,
    bool_or(source IS DISTINCT FROM 'tvmaze') AS in_movies,
    bool_or(source IS NOT DISTINCT FROM 'tvmaze') AS in_shows
FROM decoded WHERE id IS NOT NULL GROUP BY id
"""

STREAM_MEDIA_UPSERT = f"""WITH {MESSAGES}, {merge_ctes("accepted")}, {normalize_ctes("merged")}
SELECT {MEDIA_COLUMNS} FROM normalized WHERE reason IS NULL
"""

ROUTE_MESSAGES = f"""WITH {MESSAGES}, {_ROUTED}
SELECT msg_partition, msg_offset, route, reason, if(reason IS NULL, id, NULL) AS id FROM routed
"""

STREAM_GENRE_RATINGS = f"""WITH {MESSAGES}, {merge_ctes("accepted")}, {LOOKUP}
SELECT genre, count(*) AS titles, avg(rating) AS avg_rating
FROM (SELECT unnest({genre_names(GENRES)}) AS genre, coalesce({RATING}, 0) AS rating
      FROM merged, lookup)
WHERE genre <> '' GROUP BY genre
"""

STREAM_INGEST_COUNTS = f"""WITH {MESSAGES}, {_ROUTED}
SELECT date_trunc('hour', sent_at) AS hour_start, route, count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS bytes
FROM routed GROUP BY ALL
"""

STREAM_NEW_TITLES = f"""WITH {MESSAGES}
SELECT * FROM (
    SELECT source || '_' || id AS id, sent_at AS first_sent_at, {TITLE} AS title
    FROM accepted
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source, accepted.id ORDER BY sent_at, msg_partition, msg_offset))
ANTI JOIN media USING (id)
"""

STREAM_PRODUCER_RUNS = f"""WITH {MESSAGES},
paced AS (
    SELECT source, id, sent_at,
        sent_at > lag(sent_at) OVER (PARTITION BY source ORDER BY sent_at) + INTERVAL 5 MINUTE
            AS after_pause
    FROM accepted)
SELECT source, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS messages,
    count(DISTINCT id) AS titles
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY source ORDER BY sent_at) AS run
      FROM paced)
GROUP BY source, run
"""
