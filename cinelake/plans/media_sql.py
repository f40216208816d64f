"""DuckDB reference SQL for the ``media`` queries."""

from cinelake.plans import feeds_sql
from cinelake.plans.shared_sql import (
    LAKE,
    LOOKUP,
    MEDIA_COLUMNS,
    PAGES,
    top_genres_by_rating,
    parse_date,
    feed_text,
    genre_names,
    json_integer,
    merge_ctes,
    normalize_ctes,
    strip_html,
)

_NORMALIZED = f"{LAKE}, {normalize_ctes('lake')}"
_ACCEPTED = f"SELECT {MEDIA_COLUMNS} FROM normalized WHERE reason IS NULL"
_UPSERTED = f"""{_ACCEPTED}
UNION ALL SELECT {MEDIA_COLUMNS} FROM media ANTI JOIN ({_ACCEPTED}) USING (id)"""
_DIFFERENCES = ", ".join(
    f"if(n.{name} IS DISTINCT FROM m.{name}, '{name}', NULL)"
    for name in MEDIA_COLUMNS.split(", ")
)
_COMPARED = f"""compared AS (
    SELECT n.*, m.id IS NOT NULL AS stored, m.rating AS old_rating,
        list_sort(list_filter([{_DIFFERENCES}], lambda f: f IS NOT NULL)) AS differing
    FROM normalized n LEFT JOIN media m ON m.id = n.id)"""

UNIFY_MEDIA = f"WITH {_NORMALIZED} {_ACCEPTED}"

NORMALIZE_MOVIES = f"{UNIFY_MEDIA} AND source = 'tmdb'"

NORMALIZE_SHOWS = f"{UNIFY_MEDIA} AND source = 'tvmaze'"

QUARANTINE_LAKE_RECORDS = f"""WITH {_NORMALIZED}
SELECT lake.source, lake.id, reason, doc
FROM normalized JOIN lake ON lake.source = normalized.source AND lake.id = raw_id
WHERE reason IS NOT NULL
"""

MEDIA_UPSERT_STATS = f"""WITH {_NORMALIZED}, {_COMPARED}
SELECT source, count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND NOT stored) AS inserted,
    count(*) FILTER (reason IS NULL AND stored) AS matched,
    count(*) FILTER (reason IS NULL AND stored AND len(differing) > 0) AS modified
FROM compared GROUP BY source
"""

MEDIA_CHANGE_FEED = f"""WITH {_NORMALIZED}, {_COMPARED}
SELECT id, if(stored, 'update', 'insert') AS change, if(stored, differing, []) AS changed_fields,
    old_rating, rating AS new_rating
FROM compared WHERE reason IS NULL AND len(differing) > 0
"""

REFRESH_MEDIA = f"WITH {_NORMALIZED} {_UPSERTED}"

DAILY_ELT = f"""WITH {PAGES}, {LAKE},
versions AS (
    SELECT source, id, rec, row_number() OVER (ORDER BY fetched_at, crawl_id, page, pos) AS seq
    FROM published WHERE id IS NOT NULL
    UNION ALL SELECT source, id, rec, 0 FROM lake),
{merge_ctes("versions")}, {normalize_ctes("merged")}
{_UPSERTED}
"""

LAKE_TO_TOP_GENRES = f"""WITH {_NORMALIZED}, {LOOKUP},
dated AS (
    SELECT {genre_names("genres")} AS names, rating FROM normalized, lookup
    WHERE (reason IS NULL OR reason = 'bad_runtime' AND numeric_runtime)
        AND {parse_date("release_date")} IS NOT NULL)
{top_genres_by_rating("dated")}
"""

ENRICH_MOVIE_GENRES = f"""WITH {LAKE}, {LOOKUP}
SELECT id, rec ->> '$.title' AS title,
    coalesce(list_transform(json_extract(rec, '$.genre_ids[*]'),
        lambda e: coalesce(lookup.names[{json_integer("e")}], 'Unknown')), []) AS genres
FROM lake, lookup WHERE source = 'tmdb'
"""

ENRICH_FROM_GENRE_LISTS = f"""WITH {LAKE},
lookup AS (
    SELECT map(list(genre_id), list(genre)) AS names
    FROM (FROM ({feeds_sql.LOAD_GENRE_LISTS})
          QUALIFY payload_id = max(payload_id) OVER (PARTITION BY genre_id)))
SELECT id, coalesce(list_transform(
    list_transform(json_extract(rec, '$.genre_ids[*]'), lambda e: {json_integer("e")}),
    lambda n: if(map_contains(lookup.names, n), lookup.names[n], 'Unknown')), []) AS genres
FROM lake, lookup WHERE source = 'tmdb'
"""

REPLAY_LAKE_TO_TOPIC = f"""WITH {LAKE}
SELECT source, id, list_sort(own_keys || ['id', '_source']) AS fields,
    list_sort(list_filter(own_keys, lambda k: json_type(rec, '$."' || k || '"') = 'NULL'))
        AS null_fields,
    {feed_text("overview", "summary")} AS summary
FROM (SELECT *, list_filter(json_keys(rec), lambda k: k NOT IN ('_id', 'id', '_source')) AS own_keys
      FROM lake WHERE rec IS NOT NULL)
"""

STRIP_HTML = f"SELECT page_id, {strip_html('html')} AS plain_text FROM pages"
