"""DuckDB reference queries for ``plans.audits``."""

from namepulse.plans.shared_sql import (
    GAZETTEER_CTE,
    ARTICLE_MESSAGES_CTE,
    COUNT_MESSAGES_CTE,
    STORED_COUNTS_CTE,
    ENTITY_TYPES_SQL,
    parse_fetch_time_sql,
    normalized,
    tokens,
)

PUBLISHING_LAG = f"""
WITH {ARTICLE_MESSAGES_CTE},
lags AS (
    SELECT partition_no, date_trunc('hour', sent.arrived_at) AS hour_start,
           epoch_us(sent.arrived_at) - epoch_us({parse_fetch_time_sql("(doc ->> 'fetched_at')")}) AS lag
    FROM sent JOIN article_messages USING (message_id))
SELECT partition_no, hour_start, count(*) AS messages, avg(lag) / 1e6 AS mean_lag,
       max(lag) / 1e6 AS max_lag, count(*) FILTER (lag > 120e6) AS over_limit
FROM lags WHERE lag IS NOT NULL GROUP BY ALL"""


def _latest_counts_sql(rows: str, alias: str) -> str:
    return f"""(
    SELECT window_start, window_end, entity, entity_type,
           first(mention_count ORDER BY emitted_at DESC NULLS LAST, mention_count DESC) AS {alias}
    FROM {rows}
    WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND entity IS NOT NULL
      AND entity_type IS NOT NULL AND mention_count IS NOT NULL
    GROUP BY ALL)"""


RECONCILIATION = f"""
WITH {COUNT_MESSAGES_CTE}, {STORED_COUNTS_CTE}
SELECT window_start::date AS day, count(*) FILTER (published = kept) AS agreeing,
       count(*) FILTER (published <> kept) AS differing,
       count(*) FILTER (kept IS NULL) AS published_only,
       count(*) FILTER (published IS NULL) AS stored_only
FROM {_latest_counts_sql("sent", "published")} FULL JOIN {_latest_counts_sql("stored", "kept")}
USING (window_start, window_end, entity, entity_type)
GROUP BY 1"""

GAZETTEER_PROBLEMS = f"""
WITH {GAZETTEER_CTE},
entries AS (
    SELECT DISTINCT surface, entity_type, {tokens("surface")} AS words,
           {normalized("surface")} AS entity, coalesce(entity_type IN {ENTITY_TYPES_SQL}, false) AS counted
    FROM gazetteer),
parts AS (
    SELECT surface, entity_type, entity, first = 1 AND last = len(words) AS whole,
           array_to_string(words[first:last], ' ') AS phrase
    FROM (SELECT *, unnest(range(first, len(words) + 1)) AS last
          FROM (SELECT *, unnest(range(1, len(words) + 1)) AS first FROM entries WHERE counted))),
findings AS (
    SELECT surface, entity_type,
           unnest([CASE WHEN coalesce(len(words), 0) = 0 THEN 'no_tokens' END,
                   CASE WHEN NOT counted THEN 'uncounted_type' END]) AS problem
    FROM entries
    UNION
    SELECT surface, parts.entity_type,
           unnest([CASE WHEN whole AND listed.entity_type <> parts.entity_type
                        THEN 'several_types' END,
                   CASE WHEN whole AND listed.entity <> parts.entity THEN 'several_spellings' END,
                   CASE WHEN NOT whole THEN 'contains_name' END])
    FROM parts JOIN listed USING (phrase))
SELECT * FROM findings WHERE problem IS NOT NULL"""
