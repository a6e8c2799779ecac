"""DuckDB SQL equivalents of the jobs in ``plans.extraction``."""

from namepulse.plans.shared_sql import (
    EVENTS_CTE,
    GAZETTEER_CTE,
    ENTITY_SPANS_CTE,
    RECOGNIZED_MENTIONS_CTE,
    ENTITY_TYPES_SQL,
    aliases,
    capitalized_runs,
    has_text,
    matches,
    normalized,
    to_utc,
)

ARTICLE_TEXT = f"""
WITH {EVENTS_CTE}
SELECT event_id, content, length(full_text)::int AS full_length,
       length(full_text) > 1000 AS truncated
FROM events WHERE {has_text("full_text")}"""

DICTIONARY_MENTIONS = f"""
WITH {EVENTS_CTE}, {GAZETTEER_CTE}, {matches("events")}
SELECT DISTINCT event_id, fetched_at, entity, entity_type FROM matches JOIN events USING (id)"""

LONGEST_SPANS = f"""
WITH RECURSIVE {EVENTS_CTE}, {GAZETTEER_CTE}, {matches("events")},
longest AS (
    SELECT id, first_token, token_count, phrase,
           string_agg(DISTINCT entity_type, ',' ORDER BY entity_type) AS entity_types
    FROM matches GROUP BY id, first_token, token_count, phrase
    QUALIFY token_count = max(token_count) OVER (PARTITION BY id, first_token)),
successors AS (
    SELECT this.id, this.first_token, min(later.first_token) AS next_token
    FROM longest AS this JOIN longest AS later
      ON later.id = this.id AND later.first_token >= this.first_token + this.token_count
    GROUP BY ALL),
chosen AS (
    SELECT id, min(first_token) AS first_token FROM longest GROUP BY id
    UNION ALL SELECT id, next_token FROM chosen JOIN successors USING (id, first_token))
SELECT id AS event_id, first_token::int AS first_token, token_count::int AS token_count, phrase,
       entity_types
FROM chosen JOIN longest USING (id, first_token)"""

TRUNCATION_LOSS = f"""
WITH {EVENTS_CTE}, {GAZETTEER_CTE}, {matches("events", "bounded")},
{matches("(SELECT id, full_text AS content FROM events)", "whole")}
SELECT entity, entity_type, count(*) AS full_events, count(*) - count(kept) AS lost_events
FROM (SELECT DISTINCT id, entity, entity_type FROM whole)
LEFT JOIN (SELECT DISTINCT id, entity, entity_type, true AS kept FROM bounded)
USING (id, entity, entity_type)
GROUP BY entity, entity_type HAVING lost_events > 0"""

RECOGNIZER_MENTIONS = f"""
WITH answers AS (SELECT row_number() OVER () AS answer, * FROM model_outputs WHERE failure IS NULL),
names AS (
    SELECT answer, event_id, tagged_at, {normalized("span.span_text")} AS entity,
           span.label AS entity_type, position
    FROM (SELECT answer, event_id, tagged_at, unnest(spans) AS span,
                 unnest(range(len(spans))) AS position FROM answers)
    WHERE span.label IN {ENTITY_TYPES_SQL} AND {has_text("span.span_text")})
SELECT event_id, {to_utc("tagged_at")} AS tagged_at,
       row_number() OVER (PARTITION BY answer ORDER BY position)::int AS mention_no, entity,
       entity_type
FROM (SELECT answer, event_id, tagged_at, entity, entity_type, min(position) AS position
      FROM names GROUP BY ALL)"""

ENTITY_SPELLINGS = f"""
WITH {ENTITY_SPANS_CTE}
SELECT entity, sum(n)::bigint AS spans, count(*) AS spellings,
       first(span_text ORDER BY n DESC, span_text) AS top_spelling
FROM (SELECT entity, span_text, count(*) AS n FROM name_spans GROUP BY ALL) GROUP BY entity"""

RULE_MODEL_MENTIONS = f"""
WITH {EVENTS_CTE}, {capitalized_runs("events")} SELECT id AS event_id, entity, entity_type FROM found"""

EXTRACTION_HEALTH = f"""
WITH {EVENTS_CTE}, {ENTITY_SPANS_CTE},
classes AS (
    SELECT date_trunc('hour', fetched_at) AS hour_start,
           CASE WHEN event_id IN (SELECT event_id FROM name_spans) THEN 'names'
                WHEN event_id IN (SELECT event_id FROM model_outputs WHERE failure IS NULL)
                    THEN 'none'
                WHEN event_id IN (SELECT event_id FROM model_outputs) THEN 'failed'
                ELSE 'unanswered' END AS class
    FROM events)
SELECT hour_start, count(*) AS events, count(*) FILTER (class = 'unanswered') AS unanswered,
       count(*) FILTER (class = 'failed') AS failed,
       count(*) FILTER (class = 'names') AS with_names,
       count(*) FILTER (class = 'none') AS without_names
FROM classes GROUP BY hour_start"""

EXTRACTOR_AGREEMENT = f"""
WITH {RECOGNIZED_MENTIONS_CTE}, {GAZETTEER_CTE}, {matches("events")},
compared AS (
    SELECT entity_type, by_dictionary, by_recognizer
    FROM (SELECT DISTINCT id, entity, entity_type, true AS by_dictionary FROM matches
          WHERE id IN (SELECT event_id FROM model_outputs WHERE failure IS NULL))
    FULL JOIN (SELECT id, entity, entity_type, true AS by_recognizer FROM recognized)
    USING (id, entity, entity_type))
SELECT entity_type, count(*) FILTER (by_dictionary AND by_recognizer) AS agreed,
       count(*) FILTER (by_dictionary AND by_recognizer IS NULL) AS dictionary_only,
       count(*) FILTER (by_dictionary IS NULL AND by_recognizer) AS recognizer_only
FROM (SELECT unnest(['ORG', 'PERSON', 'GPE', 'PRODUCT']) AS entity_type)
LEFT JOIN compared USING (entity_type) GROUP BY entity_type"""

UNLISTED_ENTITIES = f"""
WITH {RECOGNIZED_MENTIONS_CTE}
SELECT entity, entity_type, count(*) AS events, count(DISTINCT url) AS stories,
       min(fetched_at) AS first_seen
FROM recognized
ANTI JOIN (SELECT {normalized("surface")} AS entity, entity_type FROM gazetteer) AS known
USING (entity, entity_type)
GROUP BY entity, entity_type"""

MERGED_ALIASES = f"""
WITH RECURSIVE {ENTITY_SPANS_CTE},
{aliases("name_spans", "count(DISTINCT event_id)")},
merged AS (
    SELECT canonical, entity_type, count(DISTINCT event_id) AS merged_events
    FROM name_spans JOIN ends USING (entity, entity_type) GROUP BY ALL)
SELECT entity, entity_type, events, canonical, merged_events
FROM names JOIN ends USING (entity, entity_type) JOIN merged USING (canonical, entity_type)"""

REVIEWED_ALIASES = f"""
WITH RECURSIVE {ENTITY_SPANS_CTE},
{aliases("name_spans", "count(DISTINCT event_id)")},
merges AS (
    SELECT own.entity, own.entity_type, own.events, canonical, head.events AS canonical_events,
           own.core AS a, head.core AS b,
           len(list_filter(range(1, least(length(a), length(b)) + 1),
                           lambda n: left(a, n) = left(b, n))) AS same
    FROM names AS own JOIN ends USING (entity, entity_type)
    JOIN names AS head ON head.entity = canonical AND head.entity_type = own.entity_type
    WHERE own.entity <> canonical)
SELECT entity, entity_type, events, canonical, canonical_events,
       CASE WHEN a = b THEN 'none'
            WHEN a[same + 2:] IN (b[same + 1:], b[same + 2:]) OR a[same + 1:] = b[same + 2:]
            THEN 'one letter' ELSE 'chain' END AS difference,
       difference = 'chain'
           OR difference = 'one letter' AND events > 1 AND 2 * events >= canonical_events
           AS doubtful
FROM merges"""
