"""DuckDB reference queries for the jobs in ``plans.stories``."""

from namepulse.plans.shared_sql import (
    EVENTS_CTE,
    GAZETTEER_CTE,
    explode_windows,
    matches,
    to_utc,
)

_STORY_WINDOW = "PARTITION BY url ORDER BY fetched_at, event_id"

FIRST_EVENTS = f"""
WITH {EVENTS_CTE}
SELECT url, event_id, source, fetched_at, headline, body, category,
       count(*) OVER (PARTITION BY url) AS copies
FROM events QUALIFY row_number() OVER ({_STORY_WINDOW}) = 1"""

STORY_WINDOW_COUNTS = f"""
WITH {EVENTS_CTE}, {GAZETTEER_CTE},
kept AS (SELECT * FROM events QUALIFY row_number() OVER ({_STORY_WINDOW}) = 1),
{matches("kept")},
found AS (SELECT DISTINCT id, fetched_at, entity, entity_type FROM matches JOIN kept USING (id))
SELECT window_start, window_end, entity, entity_type, count(*) AS story_count
FROM {explode_windows("found")} GROUP BY ALL"""

STORY_REVISIONS = f"""
WITH {EVENTS_CTE},
changes AS (
    SELECT *, headline IS DISTINCT FROM lag(headline) OVER story
              OR body IS DISTINCT FROM lag(body) OVER story AS changed
    FROM events WINDOW story AS ({_STORY_WINDOW})),
versions AS (
    SELECT url, version_no, headline, min(fetched_at) AS valid_from, count(*) AS events
    FROM (SELECT *, sum(changed::int) OVER ({_STORY_WINDOW})::int AS version_no FROM changes)
    GROUP BY ALL)
SELECT url, version_no, headline, valid_from,
       lead(valid_from) OVER (PARTITION BY url ORDER BY version_no) AS valid_to, events
FROM versions"""

SESSION_STARTS = f"""
WITH {EVENTS_CTE}
SELECT event_id, url, fetched_at, headline FROM events
QUALIFY coalesce(fetched_at > lag(fetched_at) OVER ({_STORY_WINDOW}) + INTERVAL 2 MINUTE, true)"""

CURRENT_STORIES = f"""
SELECT url, {to_utc("min(fetched_at) OVER story")} AS first_seen, {to_utc("fetched_at")} AS last_seen,
       count(*) OVER story AS deliveries, event_id, headline, body, category
FROM articles WINDOW story AS (PARTITION BY url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, event_id DESC) = 1"""

ON_TIME_PREDICTIONS = f"""
WITH {EVENTS_CTE},
answers AS (
    SELECT DISTINCT event_id, {to_utc("tagged_at")} AS tagged_at,
           coalesce(len(spans), 0)::int AS span_count
    FROM model_outputs WHERE failure IS NULL)
SELECT event_id, tagged_at, span_count, url, fetched_at FROM answers JOIN events USING (event_id)
WHERE tagged_at BETWEEN fetched_at AND fetched_at + INTERVAL 2 MINUTE"""
