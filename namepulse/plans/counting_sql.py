"""DuckDB reference queries for ``plans.counting``."""

from namepulse.plans.shared_sql import (
    DECODED_ARTICLES_CTE,
    GAZETTEER_CTE,
    MENTIONS_CTE,
    capitalized_runs,
    closed,
    explode_windows,
    matches,
)

_SELECT_COUNTS = (
    "SELECT window_start, window_end, entity, entity_type, count(*) AS mention_count"
)

_DICTIONARY_MENTIONS_CTE = f"""{DECODED_ARTICLES_CTE}, {GAZETTEER_CTE}, {matches("decoded")},
found AS (
    SELECT DISTINCT id, fetched_at, entity, entity_type
    FROM matches JOIN decoded USING (id))"""

CLOSED_DICTIONARY_COUNTS = f"""
WITH {_DICTIONARY_MENTIONS_CTE} {_SELECT_COUNTS} FROM {explode_windows("found")} WHERE {closed("found")} GROUP BY ALL"""

CLOSED_RULE_MODEL_COUNTS = f"""
WITH {DECODED_ARTICLES_CTE}, {capitalized_runs("decoded")}
{_SELECT_COUNTS} FROM {explode_windows("found")} WHERE {closed("found")} GROUP BY ALL"""

FIVE_MINUTE_COUNTS = f"""
WITH {_DICTIONARY_MENTIONS_CTE} {_SELECT_COUNTS} FROM {explode_windows("found", 5)} GROUP BY ALL"""

RUNNING_COUNTS = f"""
WITH {_DICTIONARY_MENTIONS_CTE} SELECT entity, entity_type, count(*) AS mention_count FROM found GROUP BY ALL"""

SLIDING_COUNTS = f"""
WITH {MENTIONS_CTE} {_SELECT_COUNTS} FROM {explode_windows("seen")} GROUP BY ALL"""

TUMBLING_COUNTS = f"""
WITH {MENTIONS_CTE}
SELECT *, mention_count / sum(mention_count) OVER (PARTITION BY window_start) AS share
FROM ({_SELECT_COUNTS} FROM {explode_windows("seen")} WHERE minute(window_start) % 2 = 0 GROUP BY ALL)"""

CLOSED_COUNTS = f"""
WITH {MENTIONS_CTE} {_SELECT_COUNTS} FROM {explode_windows("seen")} WHERE {closed("seen")} GROUP BY ALL"""

CLOSED_DISTINCT_COUNTS = f"""
WITH {MENTIONS_CTE}, once AS (SELECT DISTINCT event_id, fetched_at, entity, entity_type FROM seen)
{_SELECT_COUNTS} FROM {explode_windows("once")} WHERE {closed("seen")} GROUP BY ALL"""

PROVISIONAL_COUNTS = f"""
WITH {MENTIONS_CTE}
SELECT *, {closed("seen")} AS is_final FROM ({_SELECT_COUNTS} FROM {explode_windows("seen")} GROUP BY ALL)"""

_DELIVERIES_CTE = f"""{MENTIONS_CTE},
delivered AS (SELECT *, time_bucket(INTERVAL 6 HOUR, arrived_at) AS delivery FROM seen),
limits AS (
    SELECT delivery,
           max(newest) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
               - INTERVAL 2 MINUTE AS late_until
    FROM (SELECT delivery, max(fetched_at) AS newest FROM delivered GROUP BY delivery))"""

COUNTS_WITHOUT_LATE_ROWS = f"""
WITH {_DELIVERIES_CTE}
{_SELECT_COUNTS} FROM {explode_windows("delivered")} JOIN limits USING (delivery)
WHERE coalesce(window_end > late_until, true) AND {closed("seen")} GROUP BY ALL"""

REPAIRED_COUNTS = f"""
WITH {_DELIVERIES_CTE}
SELECT window_start, window_end, entity, entity_type,
       count(*) FILTER (coalesce(window_end > late_until, true)) AS on_time,
       count(*) FILTER (window_end <= late_until) AS recovered, count(*) AS mention_count
FROM {explode_windows("delivered")} JOIN limits USING (delivery)
WHERE {closed("seen")} GROUP BY ALL"""

COUNTS_ACROSS_CUTOVER = f"""
WITH {MENTIONS_CTE},
early AS (SELECT * FROM seen WHERE fetched_at < TIMESTAMP '2025-03-05 00:00:00'),
first_job AS (
    {_SELECT_COUNTS} FROM {explode_windows("early", 5)}
    WHERE window_end <= (SELECT max(fetched_at) FROM early) - INTERVAL 5 MINUTE GROUP BY ALL)
SELECT * FROM first_job UNION ALL
{_SELECT_COUNTS} FROM {explode_windows("seen")}
WHERE coalesce(window_start > (SELECT max(window_start) FROM first_job), true) AND {closed("seen")}
GROUP BY ALL"""

LOSS_BY_DELAY = f"""
WITH {MENTIONS_CTE},
marked AS (
    SELECT date_trunc('minute', fetched_at) AS minute,
           max(fetched_at) OVER (ORDER BY epoch_us(arrived_at)
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM seen),
losses AS (
    SELECT delay_seconds,
           (minute + INTERVAL 1 MINUTE <= high_mark - to_seconds(delay_seconds))::int
           + (minute + INTERVAL 2 MINUTE <= high_mark - to_seconds(delay_seconds))::int AS missed
    FROM marked, unnest([0, 30, 60, 120, 300, 900, 3600]) AS delays(delay_seconds))
SELECT delay_seconds, count(*) FILTER (missed = 1) AS missed_one,
       count(*) FILTER (missed = 2) AS missed_both,
       coalesce(sum(missed), 0) / (2 * count(*)) AS lost_share
FROM losses GROUP BY delay_seconds"""
