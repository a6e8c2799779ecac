"""DuckDB SQL equivalents of the jobs in ``plans.dashboard``."""

from namepulse.plans.shared_sql import (
    COUNT_MESSAGES_CTE,
    STORED_COUNTS_CTE,
    ENTITY_TYPES_SQL,
    aliases,
    select_top_ten,
)

_KEY_COLUMNS = "window_start, window_end, entity, entity_type"
_HAS_KEY = (
    "window_start IS NOT NULL AND window_end IS NOT NULL AND entity IS NOT NULL "
    "AND entity_type IS NOT NULL"
)
_HAS_ENTITY_AND_COUNT = "entity IS NOT NULL AND mention_count IS NOT NULL"
_LATEST_FIRST_WINDOW = (
    f"PARTITION BY {_KEY_COLUMNS} ORDER BY emitted_at DESC NULLS LAST, record_id DESC"
)
_INDEX_NAME = "'entity-counts-' || strftime(emitted_at, '%Y.%m.%d')"


def _totals(rows: str, condition: str = "true") -> str:
    return f"""
    SELECT entity, sum(mention_count) AS total FROM {rows}
    WHERE {_HAS_ENTITY_AND_COUNT} AND {condition} GROUP BY entity"""


TOP_ENTITIES = select_top_ten(_totals("stored_counts"))

TOP_MERGED_ENTITIES = f"""
WITH RECURSIVE counted AS (SELECT * FROM stored_counts WHERE {_HAS_ENTITY_AND_COUNT}),
typed AS (SELECT * FROM counted WHERE entity_type IS NOT NULL),
{aliases("typed", "sum(mention_count)")},
totals AS (
    SELECT coalesce(canonical, entity) AS name, sum(mention_count)::bigint AS total,
           sum(if(canonical <> entity, mention_count, 0))::bigint AS from_variants,
           count(DISTINCT entity) FILTER (canonical <> entity) AS variants
    FROM counted LEFT JOIN ends USING (entity, entity_type) GROUP BY name)
SELECT row_number() OVER (ORDER BY total DESC, name)::int AS rank, name AS entity, * EXCLUDE name
FROM totals QUALIFY rank <= 10"""

_VIEW_FILTER = (
    "emitted_at >= '2025-02-23 23:58:00' AND emitted_at < '2025-02-27 00:04:00' "
    "AND entity_type IN ('ORG', 'PRODUCT')"
)

TOP_ENTITIES_IN_RANGE = f"""
WITH {STORED_COUNTS_CTE} {select_top_ten(_totals("stored", _VIEW_FILTER))}"""

INDEXED_COUNTS = f"""
WITH {COUNT_MESSAGES_CTE}
SELECT message_id, doc ->> 'window_start' AS window_start, doc ->> 'window_end' AS window_end,
       entity, entity_type, mention_count, emitted_at, emitted_at::date AS day,
       {_INDEX_NAME} AS index_name
FROM sent WHERE doc IS NOT NULL"""

LIVE_TOP_ENTITIES = f"""
WITH {COUNT_MESSAGES_CTE} {select_top_ten(_totals("sent"))}"""

MOVING_TOP_ENTITIES = f"""
WITH {COUNT_MESSAGES_CTE}, clock AS (SELECT max(emitted_at) AS as_of FROM sent WHERE {_HAS_ENTITY_AND_COUNT})
SELECT * FROM clock, ({select_top_ten(_totals("sent, clock", "emitted_at > as_of - INTERVAL 24 HOUR"))})"""

ENTITY_DEGREES = f"""
WITH {COUNT_MESSAGES_CTE},
edges AS (
    SELECT * FROM sent WHERE {_HAS_KEY} AND mention_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_KEY_COLUMNS} ORDER BY arrived_at DESC, message_id DESC) = 1)
SELECT entity, entity_type, count(*) AS windows, sum(mention_count)::bigint AS total,
       min(window_start) AS first_window, max(window_start) AS last_window
FROM edges GROUP BY ALL"""

DAY_SUMMARIES = f"""
WITH {STORED_COUNTS_CTE}
SELECT coalesce({_INDEX_NAME}, 'entity-counts-undated') AS index_name, count(*) AS records,
       count(DISTINCT entity) AS entities,
       count(DISTINCT window_start || '/' || window_end) AS windows,
       coalesce(sum(mention_count), 0)::bigint AS total,
       count(*) FILTER (window_end::date < emitted_at::date) AS carried_over
FROM stored GROUP BY 1"""

COMPACTED_COUNTS = f"""
WITH {STORED_COUNTS_CTE}
SELECT *, emitted_at::date AS day, count(*) OVER (PARTITION BY {_KEY_COLUMNS}) AS copies
FROM stored QUALIFY row_number() OVER ({_LATEST_FIRST_WINDOW}) = 1"""

MERGED_COUNTS = f"""
WITH {STORED_COUNTS_CTE}, {COUNT_MESSAGES_CTE},
candidates AS (
    SELECT {_KEY_COLUMNS}, mention_count, emitted_at, 'stored' AS origin, record_id AS id FROM stored
    UNION ALL SELECT {_KEY_COLUMNS}, mention_count, emitted_at, 'message', message_id FROM sent)
SELECT * EXCLUDE (id) FROM candidates
WHERE {_HAS_KEY} AND mention_count IS NOT NULL AND emitted_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_KEY_COLUMNS} ORDER BY emitted_at DESC, origin, id DESC) = 1"""

CORRECTED_TOTALS = f"""
WITH {STORED_COUNTS_CTE},
usable AS (
    SELECT *, row_number() OVER ({_LATEST_FIRST_WINDOW}) = 1 AS latest,
           epoch_us(window_start) % (epoch_us(window_end) - epoch_us(window_start)) = 0 AS aligned
    FROM stored WHERE {_HAS_KEY} AND mention_count IS NOT NULL AND window_end > window_start)
SELECT entity, sum(mention_count)::bigint AS chart_total,
       (sum(mention_count) FILTER (latest))::bigint AS latest_total,
       coalesce(sum(mention_count) FILTER (latest AND aligned), 0)::bigint AS corrected_total
FROM usable GROUP BY entity"""

TOP_ENTITY_TIMELINE = f"""
WITH {STORED_COUNTS_CTE},
usable AS (
    SELECT entity, date_trunc('hour', emitted_at) AS hour_start, mention_count
    FROM stored WHERE {_HAS_ENTITY_AND_COUNT} AND emitted_at IS NOT NULL),
hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM usable),
hourly AS (
    SELECT entity, hour_start, coalesce(sum(mention_count), 0)::bigint AS total
    FROM ({select_top_ten(_totals("usable"))}) CROSS JOIN hours LEFT JOIN usable USING (entity, hour_start)
    GROUP BY entity, hour_start)
SELECT *, sum(total) OVER (PARTITION BY entity ORDER BY hour_start)::bigint AS running_total
FROM hourly"""

DAILY_TOP_ENTITIES = f"""
WITH {STORED_COUNTS_CTE},
ranked AS (
    SELECT day, entity_type,
           row_number() OVER (PARTITION BY day, entity_type ORDER BY total DESC, entity)::int
               AS rank,
           entity, total
    FROM (SELECT emitted_at::date AS day, entity_type, entity, sum(mention_count)::bigint AS total
          FROM stored WHERE {_HAS_ENTITY_AND_COUNT} AND emitted_at IS NOT NULL AND entity_type IN {ENTITY_TYPES_SQL}
          GROUP BY ALL))
SELECT today.*, yesterday.rank AS previous_rank
FROM ranked AS today LEFT JOIN ranked AS yesterday
  ON yesterday.day = today.day - 1 AND yesterday.entity_type = today.entity_type
 AND yesterday.entity = today.entity
WHERE today.rank <= 10"""

MISSING_WINDOWS = f"""
WITH {STORED_COUNTS_CTE},
present AS (
    SELECT DISTINCT date_trunc('minute', window_start) AS minute
    FROM stored WHERE window_start IS NOT NULL),
missing AS (
    SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute
    FROM present
    EXCEPT SELECT minute FROM present)
SELECT min(minute) AS first_missing, max(minute) AS last_missing, count(*) AS missing_windows
FROM (SELECT minute, minute - to_minutes(row_number() OVER (ORDER BY minute)) AS run FROM missing)
GROUP BY run"""

STORE_AFTER_RETENTION = f"""
WITH {STORED_COUNTS_CTE}, dated AS (SELECT *, emitted_at::date AS day FROM stored)
SELECT day, record_id, {_KEY_COLUMNS}, mention_count::bigint AS mention_count, emitted_at,
       1::bigint AS records
FROM dated WHERE day IS NULL OR day >= DATE '2025-02-23'
UNION ALL
SELECT day, NULL, NULL, NULL, entity, entity_type, sum(mention_count)::bigint, NULL, count(*)
FROM dated WHERE day < DATE '2025-02-23' GROUP BY day, entity, entity_type"""
