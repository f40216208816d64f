"""DuckDB reference SQL for the ``feeds`` queries."""

from cinelake.plans.shared_sql import PAGES, TITLE, json_integer, json_object, number

SCAN_MOVIE_PAGES = f"""WITH {PAGES}
SELECT crawl_id, page, pos, id, rec ->> '$.title' AS title,
    rec ->> '$.release_date' AS release_date, {number("rec ->> '$.vote_average'")} AS vote_average
FROM listed WHERE source = 'tmdb'
"""

SCAN_SHOW_PAGES = f"""WITH {PAGES}
SELECT crawl_id, page, pos, id, rec ->> '$.name' AS name, rec ->> '$.premiered' AS premiered,
    list_filter(['id', 'name', 'premiered'], lambda k: NOT list_contains(json_keys(rec), k))
        AS missing_keys,
    kept
FROM listed WHERE source = 'tvmaze'
"""

CRAWL_STOP_PAGES = f"""WITH {PAGES}
SELECT s.crawl_id, s.source, stop_page,
    CASE WHEN p.page IS NULL THEN 'missing' WHEN coalesce(status >= 400, true) THEN 'failed'
        WHEN NOT readable THEN 'unreadable' ELSE 'empty' END AS reason,
    (SELECT count(*) FROM published r WHERE r.crawl_id = s.crawl_id AND r.source = s.source)
        AS records,
    (SELECT count(*) FROM listed r
     WHERE r.crawl_id = s.crawl_id AND r.source = s.source AND kept AND r.page > stop_page)
        AS ignored_records
FROM stops s LEFT JOIN landed p
    ON p.crawl_id = s.crawl_id AND p.source = s.source AND p.page = stop_page
"""

PUBLISH_FEEDS = f"""WITH {PAGES}
SELECT source, fetched_at AS extracted_at, id, {TITLE} AS title,
    len(list_distinct(json_keys(rec) || ['_source', '_extracted_at']))::INT AS field_count
FROM published
"""

STREAM_FAN_IN = f"""WITH {PAGES}
SELECT source, id, count(*) AS messages,
    min(fetched_at) AS first_extracted_at, max(fetched_at) AS last_extracted_at
FROM listed WHERE kept GROUP BY ALL
"""

LOAD_GENRE_LISTS = f"""
WITH bodies AS (SELECT payload_id, kind, {json_object("body")} AS rec FROM genre_payloads),
entries AS (
    SELECT payload_id, pos, {json_integer("entry -> '$.id'")} AS genre_id, entry -> '$.name' AS name
    FROM (SELECT payload_id, unnest(rec -> '$.genres[*]') AS entry,
              generate_subscripts(rec -> '$.genres[*]', 1) AS pos
          FROM bodies WHERE kind = 'api')
    UNION ALL
    SELECT payload_id, pos,
        if(regexp_full_match(key, '[+-]?[0-9]+'), try_cast(key AS BIGINT), NULL), name
    FROM (SELECT payload_id, unnest(json_keys(rec)) AS key, unnest(rec -> '$.*') AS name,
              generate_subscripts(json_keys(rec), 1) AS pos
          FROM bodies WHERE kind = 'file'))
SELECT payload_id, genre_id, name ->> '$' AS genre, genre_names.genre AS known_genre
FROM entries LEFT JOIN genre_names USING (genre_id)
QUALIFY bool_and(genre_id IS NOT NULL AND name IS NOT NULL) OVER (PARTITION BY payload_id)
    AND pos = max(pos) OVER (PARTITION BY payload_id, genre_id)
"""
