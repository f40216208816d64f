"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference SQL favors simplicity over scalability. It follows the same business rules as the
Spark code, so it catches implementation errors; tests with hand-written rows verify the rules
themselves. ``LOOKUP``, ``LAKE``, ``MESSAGES`` and ``PAGES`` are lists of CTEs.
"""

_WHITESPACE_PATTERN = r"[\s\pZ\x0b\x1c-\x1f\x85]+"
_QUOTED_STRING_PATTERN = r"""''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*\""""

MEDIA_COLUMNS = (
    "id, title, type, release_date, genres, rating, summary, runtime, source"
)


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def strip_html(html: str) -> str:
    without_tags = f"regexp_replace({html}, '<[^>]+>', '', 'g')"
    return f"nullif({strip(without_tags)}, '')"


def parse_date(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'
        THEN try_cast({text} AS DATE) END"""


def parse_timestamp(text: str) -> str:
    """Build SQL that parses an ISO 8601 string with an offset into a UTC timestamp."""
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}')
        THEN {to_utc(f"try_cast({text} AS TIMESTAMPTZ)")} END"""


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def number(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN try_cast({text} AS DOUBLE) END"""


def json_integer(value: str) -> str:
    """Build SQL that casts a JSON value to BIGINT, or null if it is not a 64-bit integer."""
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT')
        THEN try_cast(({value}) ->> '$' AS BIGINT) END"""


def json_kind(value: str) -> str:
    return f"""CASE json_type({value}) WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
        ELSE lower(json_type({value})) END"""


def json_object(text: str) -> str:
    parsed = f"try_cast({text} AS JSON)"
    return f"CASE WHEN json_type({parsed}) = 'OBJECT' THEN {parsed} END"


def feed_field(movie_path: str, show_path: str) -> str:
    """Build SQL that extracts a JSON value from ``rec``, choosing the path by ``source``."""
    return f"(CASE source WHEN 'tmdb' THEN rec -> '$.{movie_path}' ELSE rec -> '$.{show_path}' END)"


def feed_text(movie_path: str, show_path: str) -> str:
    return f"({feed_field(movie_path, show_path)} ->> '$')"


def movie_genres(codes: str) -> str:
    """Build SQL that maps all-digit genre codes to names. Needs ``lookup`` in the FROM clause."""
    return f"""list_transform(list_filter({codes}, lambda c: regexp_full_match(c, '[0-9]+')),
        lambda c: coalesce(lookup.names[try_cast(c AS BIGINT)], c))"""


def genre_names(genres: str) -> str:
    return f"""coalesce(CASE source WHEN 'tmdb' THEN {movie_genres(genres)}
        ELSE list_transform(list_filter({genres}, lambda g: g IS NOT NULL),
            lambda g: {strip("g")}) END, [])"""


def parse_list_literal(text: str, allow_integers: bool = True) -> str:
    """Build SQL that parses a bracketed list literal, returning null if it is malformed."""
    item_pattern = (
        f"(?:{_QUOTED_STRING_PATTERN}|-?[0-9]+)"
        if allow_integers
        else f"(?:{_QUOTED_STRING_PATTERN})"
    )
    return rf"""CASE WHEN regexp_full_match({text}, '\[\s*({item_pattern}\s*(,\s*{item_pattern}\s*)*)?\]')
        THEN list_transform(regexp_extract_all({text}, '{item_pattern}'), lambda i:
            CASE WHEN i[1] IN ('''', '"') THEN regexp_replace(i[2:-2], '\\([''"\\])', '\1', 'g')
            ELSE i END) END"""


def split_on_commas(text: str) -> str:
    return f"list_transform(string_split({text}, ','), lambda p: {strip('p')})"


def parse_report_genres(text: str) -> str:
    return f"""CASE WHEN {strip(text)} LIKE '[%]'
        THEN coalesce(list_transform({parse_list_literal(strip(text), False)}, lambda p: {strip("p")}), [])
        ELSE {split_on_commas(text)} END"""


def parse_training_genres(text: str) -> str:
    return f"""CASE WHEN {strip(text)} LIKE '[%]' THEN coalesce({parse_list_literal(strip(text))}, [])
        WHEN {strip(text)} = '' THEN [] ELSE {split_on_commas(text)} END"""


TITLE = feed_text("title", "name")
RATING = number(feed_text("vote_average", "rating.average"))
GENRES = f"""CASE WHEN json_type({feed_field("genre_ids", "genres")}) = 'ARRAY'
    THEN {feed_field("genre_ids", "genres")} ->> '$[*]' END"""

LOOKUP = "lookup AS (SELECT map(list(genre_id), list(genre)) AS names FROM genre_names)"

LAKE = f"""lake AS (
    SELECT source, id, doc, {json_object("doc")} AS rec
    FROM (SELECT 'tmdb' AS source, id, doc FROM lake_movies
          UNION ALL SELECT 'tvmaze', id, doc FROM lake_shows))"""

MESSAGES = f"""decoded AS MATERIALIZED (
    SELECT *, rec ->> '$._source' AS source, {json_integer("rec -> '$.id'")} AS id,
        {parse_timestamp("rec ->> '$._extracted_at'")} AS extracted_at
    FROM (SELECT msg_partition, msg_offset, {to_utc("sent_at")} AS sent_at, msg_value,
              {json_object("try(decode(msg_value))")} AS rec
          FROM (SELECT DISTINCT * FROM raw_messages))),
accepted AS MATERIALIZED (
    SELECT *,
        row_number() OVER (ORDER BY extracted_at NULLS FIRST, msg_partition, msg_offset) AS seq
    FROM decoded WHERE source IN ('tmdb', 'tvmaze') AND id IS NOT NULL)"""

PAGES = f"""landed AS MATERIALIZED (
    SELECT *, coalesce(status < 400 AND json_type(items) = 'ARRAY'
        AND len(list_filter(json_extract(items, '$[*]'), lambda e: json_type(e) = 'OBJECT'))
            = json_array_length(items), false) AS readable
    FROM (SELECT DISTINCT crawl_id, source, page, {to_utc("fetched_at")} AS fetched_at, status,
              try_cast(body AS JSON) -> if(source = 'tmdb', '$.results', '$') AS items
          FROM feed_pages WHERE source IN ('tmdb', 'tvmaze'))),
listed AS MATERIALIZED (
    SELECT *, {json_integer("rec -> '$.id'")} AS id,
        source = 'tmdb' OR list_has_all(json_keys(rec), ['id', 'name', 'premiered']) AS kept
    FROM (SELECT crawl_id, source, page, fetched_at, unnest(items -> '$[*]') AS rec,
              unnest(range(json_array_length(items)::BIGINT))::INT AS pos
          FROM landed WHERE readable)),
stops AS (
    SELECT crawl_id, source, min(page)::INT AS stop_page
    FROM (SELECT crawl_id, source, unnest(range(if(source = 'tmdb', 1, 0), count(*) + 2)) AS page
          FROM landed GROUP BY crawl_id, source)
    ANTI JOIN (SELECT * FROM listed WHERE kept) USING (crawl_id, source, page)
    GROUP BY ALL),
published AS (
    SELECT listed.* FROM listed JOIN stops USING (crawl_id, source)
    WHERE kept AND page >= if(source = 'tmdb', 1, 0) AND page < stop_page)"""


def merge_ctes(relation: str) -> str:
    """Build the ``winners`` (latest value per field) and ``merged`` (one record per key) CTEs.

    ``relation`` must have ``source``, ``id``, ``rec`` and ``seq`` columns.
    """
    return f"""winners AS (
    SELECT * EXCLUDE (rec)
    FROM (SELECT *, unnest(json_keys(rec)) AS field, unnest(rec -> '$.*') AS value FROM {relation})
    WHERE field <> '_id'
    QUALIFY row_number() OVER (PARTITION BY source, id, field ORDER BY seq DESC) = 1),
merged AS MATERIALIZED (
    SELECT source, id, json_group_object(field, value) AS rec FROM winners GROUP BY source, id)"""


def normalize_ctes(relation: str) -> str:
    """Build the ``normalized`` CTE of media rows, with a rejection ``reason`` for invalid ones.

    ``relation`` must have ``source``, ``id`` and ``rec`` columns.
    """
    return rf"""normalized AS MATERIALIZED (
    SELECT source || '_' || id AS id, id AS raw_id,
        if({feed_field("title", "name")} IS NULL, '', {TITLE}) AS title,
        if(source = 'tmdb', 'movie', 'tvshow') AS type,
        if({feed_field("release_date", "premiered")} IS NULL, '',
            {feed_text("release_date", "premiered")}) AS release_date,
        if({feed_field("genre_ids", "genres")} IS NULL, [], {GENRES}) AS genres,
        coalesce(score, 0) AS rating,
        {strip_html(feed_text("overview", "summary"))} AS summary,
        coalesce(minutes, 0) AS runtime, source,
        CASE WHEN rec IS NULL THEN 'unreadable'
            WHEN source = 'tmdb' AND json_type(rec, '$.vote_average') <> 'NULL' AND score IS NULL
                THEN 'bad_rating'
            WHEN json_type(rec, '$.runtime') <> 'NULL' AND minutes IS NULL THEN 'bad_runtime'
        END AS reason,
        {json_kind("rec -> '$.runtime'")} = 'number'
            OR regexp_full_match(rec ->> '$.runtime', '\s*[+-]?\d+\s*') AS numeric_runtime
    FROM (SELECT *, {RATING} AS score,
              CASE WHEN {json_kind("rec -> '$.runtime'")} = 'number'
                      OR regexp_full_match(rec ->> '$.runtime', '\s*[+-]?\d+\s*')
                  THEN try_cast(trunc(try_cast(rec ->> '$.runtime' AS DOUBLE)) AS INT)
              END AS minutes
          FROM {relation}))"""


def top_genres_by_rating(relation: str) -> str:
    """Build a query for the top five genres by mean rating.

    ``relation`` must have ``names`` and ``rating`` columns.
    """
    return f"""SELECT row_number() OVER (ORDER BY round(avg(rating), 6) DESC, genre)::INT AS rank,
    genre, avg(rating) AS avg_rating, count(*) AS titles
FROM (SELECT unnest(names) AS genre, rating FROM {relation})
WHERE genre <> '' GROUP BY genre QUALIFY rank <= 5"""
