"""DuckDB reference queries for the jobs in ``plans.messages``."""

from namepulse.plans.shared_sql import (
    DECODED_ARTICLES_CTE,
    ARTICLE_MESSAGES_CTE,
    COUNT_MESSAGES_CTE,
    ENTITY_TYPES_SQL,
    parse_fetch_time_sql,
    has_text,
)

_ARTICLE_FIELDS_SQL = (
    "['event_id', 'source', 'fetched_at', 'headline', 'body', 'url', 'category']"
)
_UUID4_PATTERN = (
    "(?i)[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)

DECODED_ARTICLE_MESSAGES = f"""
WITH {DECODED_ARTICLES_CTE}
SELECT message_id, doc ->> 'event_id' AS event_id, doc ->> 'source' AS source, fetched_at,
       doc ->> 'headline' AS headline, doc ->> 'body' AS body, doc ->> 'url' AS url,
       doc ->> 'category' AS category
FROM decoded"""

DEAD_LETTERS = f"""
WITH {ARTICLE_MESSAGES_CTE}
SELECT message_id,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'malformed_json'
            WHEN (doc ->> 'fetched_at') IS NULL THEN 'missing_time'
            WHEN {parse_fetch_time_sql("(doc ->> 'fetched_at')")} IS NULL THEN 'bad_time' END AS reason,
       coalesce(octet_length(payload), 0)::int AS payload_bytes
FROM sent WHERE reason IS NOT NULL"""

ARTICLE_VIOLATIONS = f"""
WITH {ARTICLE_MESSAGES_CTE},
fields AS (
    SELECT message_id, field, doc ->> field AS value, json_type(doc, field) AS kind
    FROM (SELECT *, unnest({_ARTICLE_FIELDS_SQL}) AS field FROM sent WHERE doc IS NOT NULL))
SELECT message_id, field,
       CASE WHEN value IS NULL THEN CASE WHEN field <> 'body' THEN 'missing' END
            WHEN kind <> 'VARCHAR' THEN 'not_text'
            WHEN field = 'body' THEN NULL
            WHEN NOT {has_text("value")} THEN 'blank'
            WHEN field = 'event_id' AND NOT regexp_full_match(value, '{_UUID4_PATTERN}')
              OR field = 'source' AND value NOT IN ('quillwire', 'tidingsapi')
              OR field = 'fetched_at' AND {parse_fetch_time_sql("value")} IS NULL THEN 'bad_value'
       END AS problem
FROM fields WHERE problem IS NOT NULL"""

MESSAGE_FIELD_PROFILE = f"""
WITH {ARTICLE_MESSAGES_CTE},
members AS (
    SELECT message_id, arrived_at::date AS day, member.key AS field,
           CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
                WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM sent, json_each(doc) AS member
    QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1)
SELECT day, field, json_type, count(*) AS messages,
       list_contains({_ARTICLE_FIELDS_SQL}, field) AND json_type = 'string'
           OR field = 'body' AND json_type = 'null' AS in_contract
FROM members GROUP BY day, field, json_type"""

COUNT_MESSAGE_VIOLATIONS = f"""
WITH {COUNT_MESSAGES_CTE}
SELECT * FROM (
    SELECT message_id, unnest(CASE WHEN doc IS NULL THEN ['malformed_json'] ELSE [
        CASE WHEN (window_end > window_start) IS NOT TRUE THEN 'bad_window' END,
        CASE WHEN emitted_at IS NULL THEN 'bad_trigger' END,
        CASE WHEN (json_type(doc, 'entity') = 'VARCHAR' AND entity <> '') IS NOT TRUE
             THEN 'bad_entity' END,
        CASE WHEN (entity_type IN {ENTITY_TYPES_SQL}) IS NOT TRUE THEN 'bad_type' END,
        CASE WHEN (mention_count >= 1) IS NOT TRUE THEN 'bad_count' END] END) AS problem
    FROM sent)
WHERE problem IS NOT NULL"""

CONSUMER_LAG = f"""
WITH {ARTICLE_MESSAGES_CTE},
bound AS (
    SELECT (max(size) + 7) // 8 AS most
    FROM (SELECT count(*) AS size FROM article_messages GROUP BY partition_no)),
queued AS (
    SELECT partition_no, sent.arrived_at, most,
           {parse_fetch_time_sql("(doc ->> 'fetched_at')")} AS fetched_at,
           (row_number() OVER (PARTITION BY partition_no ORDER BY sent.arrived_at, message_id) - 1)
               // most + 1 AS turn
    FROM sent JOIN article_messages USING (message_id), bound)
SELECT delivery_no, partition_no, count(*) FILTER (turn = delivery_no) AS consumed,
       count(fetched_at) FILTER (turn = delivery_no) AS decoded,
       count(*) FILTER (turn > delivery_no) AS lag_messages,
       min(arrived_at) FILTER (turn > delivery_no) AS oldest_waiting,
       lag_messages > 2 * most AS warning
FROM queued, (SELECT DISTINCT turn::int AS delivery_no FROM queued)
GROUP BY delivery_no, partition_no, most"""
