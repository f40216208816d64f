"""DuckDB SQL equivalents of the exact (non-approximate) ``topic`` queries."""

from cinelake.plans.shared_sql import LAKE, MESSAGES, RATING, json_kind, merge_ctes

MERGE_LAKE_FIELDS = f"""WITH {MESSAGES}, {merge_ctes("accepted")}
SELECT source, id, field, msg_partition, msg_offset, {json_kind("value")} AS json_type,
    CASE json_type(value) WHEN 'VARCHAR' THEN value ->> '$' END AS text_value,
    CASE json_type(value) WHEN 'ARRAY' THEN json_array_length(value)::INT
        WHEN 'OBJECT' THEN len(json_keys(value))::INT END AS members
FROM winners
"""

LAKE_UPSERT_STATS = f"""WITH {MESSAGES}, {LAKE}
SELECT source, day, count(*) FILTER (inserts) AS inserted, count(*) FILTER (NOT inserts) AS updated
FROM (SELECT source, sent_at::DATE AS day, lake.doc IS NULL AND 1 = row_number() OVER (
          PARTITION BY source, id ORDER BY sent_at, msg_partition, msg_offset) AS inserts
      FROM accepted LEFT JOIN lake USING (source, id))
GROUP BY ALL
"""

TITLE_RATING_HISTORY = f"""WITH {MESSAGES},
rated AS (
    SELECT *,
        rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY source, id ORDER BY seq) AS starts
    FROM (SELECT source, id, seq, extracted_at, {RATING} AS rating FROM accepted)
    WHERE rating IS NOT NULL AND extracted_at IS NOT NULL)
SELECT source, id, version, min(rating) AS rating, min(extracted_at) AS valid_from,
    lead(min(extracted_at)) OVER (PARTITION BY source, id ORDER BY version) AS valid_to,
    count(*) AS messages
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY source, id ORDER BY seq) AS version
      FROM rated)
GROUP BY source, id, version
"""

DAILY_CATALOG_BACKFILL = f"""WITH {MESSAGES},
stamped AS MATERIALIZED (
    SELECT source, id, seq, extracted_at::DATE AS day, {RATING} AS rating
    FROM accepted WHERE extracted_at IS NOT NULL),
held AS (
    SELECT d.source, d.day, id, min(m.day) AS first_day,
        coalesce(arg_max(rating, seq) FILTER (rating IS NOT NULL), 0) AS rating
    FROM (SELECT DISTINCT source, day FROM stamped) d
    JOIN stamped m ON m.source = d.source AND m.day <= d.day
    GROUP BY ALL)
SELECT source, day, count(*) AS titles, count(*) FILTER (first_day = day) AS new_titles,
    avg(rating) AS avg_rating
FROM held GROUP BY ALL
"""

STALE_MESSAGES = f"""WITH {MESSAGES}
SELECT msg_partition, msg_offset, source, id, extracted_at,
    max(extracted_at) OVER (PARTITION BY source, id ORDER BY sent_at, msg_partition, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
FROM accepted QUALIFY newest_seen > extracted_at
"""

RAW_FIELD_PROFILE = f"""WITH {MESSAGES}
SELECT source, field, {json_kind("value")} AS json_type, count(*) AS messages,
    count(DISTINCT id) AS titles, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM (SELECT source, id, sent_at, unnest(json_keys(rec)) AS field, unnest(rec -> '$.*') AS value
      FROM accepted)
GROUP BY ALL
"""

TOPIC_OFFSET_AUDIT = """
WITH messages AS (
    SELECT msg_partition, msg_offset, count(*) AS copies,
        msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1
            AS skipped,
        msg_value IS NOT NULL AND 1 < row_number() OVER (
            PARTITION BY msg_value ORDER BY sent_at, msg_partition, msg_offset) AS is_resend
    FROM raw_messages GROUP BY msg_partition, msg_offset, sent_at, msg_value)
SELECT msg_partition, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gaps,
    count(*) FILTER (is_resend) AS resent
FROM messages GROUP BY ALL
"""

RECONCILE_LAYERS = f"""WITH {MESSAGES}, {LAKE}
SELECT id, bool_or(layer = 'topic') AS in_topic, bool_or(layer = 'lake') AS in_lake,
    bool_or(layer = 'media') AS in_media
FROM (SELECT source || '_' || id AS id, 'topic' AS layer FROM accepted
      UNION SELECT source || '_' || id, 'lake' FROM lake
      UNION SELECT id, 'media' FROM media)
GROUP BY id HAVING count(*) < 3
"""
