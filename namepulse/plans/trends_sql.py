"""DuckDB reference queries for the jobs in ``plans.trends``."""

from namepulse.plans.shared_sql import (
    MENTIONS_CTE,
    RECOGNIZED_MENTIONS_CTE,
    closed,
    explode_windows,
)

ENTITY_TOTALS = f"""
WITH {MENTIONS_CTE}
SELECT entity, entity_type, count(*) AS mention_count, count(DISTINCT event_id) AS events,
       count(DISTINCT story_id) AS stories, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen
FROM seen GROUP BY ALL"""

MENTION_ROLLUP = f"""
WITH {MENTIONS_CTE},
periods AS (
    SELECT *, unnest(['hour', 'day', 'all']) AS grain,
           unnest([strftime(fetched_at, '%Y-%m-%dT%H'), strftime(fetched_at, '%Y-%m-%d'), 'all'])
               AS period
    FROM seen)
SELECT grain, period, coalesce(entity_type, 'ALL') AS entity_type, count(*) AS mention_count,
       count(DISTINCT entity) AS entities, count(DISTINCT event_id) AS events
FROM periods GROUP BY GROUPING SETS ((grain, period, entity_type), (grain, period))"""

TRENDING_ENTITIES = f"""
WITH {MENTIONS_CTE},
hourly AS (
    SELECT date_trunc('hour', fetched_at) AS hour_start, entity, count(*) AS n
    FROM seen GROUP BY ALL),
gains AS (
    SELECT now.hour_start, now.entity, now.n AS mention_count,
           coalesce(earlier.n, 0) AS previous_count,
           now.n - coalesce(earlier.n, 0) AS gain
    FROM hourly AS now LEFT JOIN hourly AS earlier
      ON earlier.entity = now.entity AND earlier.hour_start = now.hour_start - INTERVAL 1 HOUR)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY gain DESC, entity)::int AS rank,
       entity, mention_count, previous_count, gain
FROM gains WHERE gain > 0 QUALIFY rank <= 10"""

ENTITY_BURSTS = f"""
WITH {MENTIONS_CTE},
minutes AS (
    SELECT entity, date_trunc('minute', fetched_at) AS minute_start, count(*) AS n
    FROM seen GROUP BY ALL),
baselines AS (
    SELECT now.entity, now.minute_start, now.n AS mention_count,
           coalesce(earlier.n, 0)::hugeint AS past
    FROM minutes AS now CROSS JOIN range(1, 61) AS steps(back)
    LEFT JOIN minutes AS earlier
      ON earlier.entity = now.entity AND earlier.minute_start = now.minute_start - to_minutes(back)
    WHERE now.n >= 10)
SELECT entity, minute_start, mention_count, avg(past) AS baseline_mean,
       stddev_pop(past) AS baseline_sd
FROM baselines GROUP BY entity, minute_start, mention_count
HAVING 60 * mention_count - sum(past) > 3 * sqrt(60 * sum(past * past) - sum(past) * sum(past))"""

TRAILING_HOUR_TOP_ENTITIES = f"""
WITH {MENTIONS_CTE}
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY total DESC, entity)::int AS rank,
       entity, total
FROM (SELECT window_end, entity, count(*) AS total FROM {explode_windows("seen", 60)} GROUP BY ALL)
QUALIFY rank <= 10"""

AMBIGUOUS_ENTITIES = """
WITH per_type AS (SELECT entity, entity_type, count(*) AS n FROM mentions GROUP BY ALL),
mixed AS (
    SELECT entity FROM mentions GROUP BY entity, event_id HAVING count(DISTINCT entity_type) > 1)
SELECT entity, string_agg(entity_type, ',' ORDER BY entity_type) AS entity_types,
       sum(n)::bigint AS mention_count,
       first(entity_type ORDER BY n DESC, entity_type) AS main_type,
       max(n) / sum(n) AS main_share,
       (SELECT count(*) FROM mixed WHERE mixed.entity = per_type.entity) AS mixed_events
FROM per_type GROUP BY entity HAVING count(*) > 1"""

REPOLL_INFLATION = """
SELECT *, row_number() OVER (ORDER BY mention_count DESC, entity) AS mention_rank,
       row_number() OVER (ORDER BY stories DESC, entity) AS story_rank,
       mention_count / stories AS inflation
FROM (SELECT entity, count(*) AS mention_count, count(DISTINCT story_id) AS stories
      FROM mentions WHERE story_id IS NOT NULL GROUP BY entity)
QUALIFY least(mention_rank, story_rank) <= 10"""

TOP_ENTITIES_BY_CATEGORY = f"""
WITH {RECOGNIZED_MENTIONS_CTE}
SELECT source, category,
       row_number() OVER (PARTITION BY source, category ORDER BY total DESC, entity)::int AS rank,
       entity, total
FROM (SELECT source, category, entity, count(*) AS total FROM recognized GROUP BY ALL)
QUALIFY rank <= 10"""

TOP_ENTITY_STORIES = f"""
WITH {RECOGNIZED_MENTIONS_CTE},
leaders AS (SELECT entity FROM recognized GROUP BY entity ORDER BY count(*) DESC, entity LIMIT 10)
SELECT entity,
       row_number() OVER (PARTITION BY entity ORDER BY mention_count DESC, url)::int AS story_rank,
       url, mention_count, headline
FROM (SELECT entity, url, count(*) AS mention_count,
             first(headline ORDER BY fetched_at DESC, event_id) AS headline
      FROM recognized JOIN leaders USING (entity) GROUP BY entity, url)
QUALIFY story_rank <= 3"""

WINDOW_TOP_ENTITIES = f"""
WITH {MENTIONS_CTE}
SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY total DESC, entity)::int AS rank,
       entity, total
FROM (SELECT window_start, window_end, entity, count(*) AS total
      FROM {explode_windows("seen")} WHERE {closed("seen")} GROUP BY ALL)
QUALIFY rank <= 10"""

FIRST_MENTIONS = f"""
WITH {MENTIONS_CTE}
SELECT entity, entity_type, event_id, fetched_at, arrived_at FROM seen
QUALIFY row_number() OVER (
    PARTITION BY entity, entity_type ORDER BY arrived_at, fetched_at, event_id) = 1"""

CLOSED_SESSIONS = f"""
WITH {MENTIONS_CTE},
starts AS (
    SELECT entity, fetched_at,
           fetched_at > lag(fetched_at) OVER (PARTITION BY entity ORDER BY fetched_at)
               + INTERVAL 2 MINUTE
               AS after_silence
    FROM seen),
numbered AS (
    SELECT *,
           count(*) FILTER (after_silence) OVER (PARTITION BY entity ORDER BY fetched_at) AS episode
    FROM starts)
SELECT entity, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(*) AS mention_count
FROM numbered GROUP BY entity, episode
HAVING last_seen <= (SELECT max(fetched_at) FROM seen) - INTERVAL 4 MINUTE"""
