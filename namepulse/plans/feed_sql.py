"""DuckDB SQL equivalents of the jobs in ``plans.feed``."""

from namepulse.plans.shared_sql import (
    GAZETTEER_CTE,
    capitalized_runs,
    closed,
    has_text,
    explode_windows,
    json_of_type,
    matches,
    strip,
    select_top_ten,
    to_utc,
)

_POLLS_CTE = f"""polls AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'no_response'
                   WHEN http_status >= 400 THEN 'http_error'
                   WHEN doc IS NULL THEN 'not_a_list' ELSE 'ok' END AS outcome
    FROM (SELECT poll_id, source, {to_utc("polled_at")} AS polled_at, http_status,
                 {json_of_type("payload", "ARRAY")} AS doc
          FROM feed_polls))"""

_ITEMS_CTE = f"""{_POLLS_CTE}, items AS (
    SELECT *, CASE WHEN item IS NULL THEN 'not_an_object'
                   WHEN NOT {has_text("headline")} THEN 'no_headline'
                   WHEN NOT {has_text("url")} THEN 'no_url' END AS problem
    FROM (
        SELECT *, item ->> 'headline' AS headline, item ->> 'url' AS url,
               item ->> 'summary' AS summary, item ->> 'category' AS category
        FROM (
            SELECT poll_id, source, polled_at, item_no::int AS item_no,
                   {json_of_type("element", "OBJECT")} AS item
            FROM (SELECT *, unnest(elements) AS element, unnest(range(len(elements))) AS item_no
                  FROM (SELECT poll_id, source, polled_at, json_extract(doc, '$[*]') AS elements
                        FROM polls WHERE outcome = 'ok')))))"""

FEED_ITEMS = f"""
WITH {_ITEMS_CTE} SELECT poll_id, item_no, headline, url, summary, category FROM items"""

POLL_STATS = f"""
WITH {_ITEMS_CTE}
SELECT poll_id, polls.source, polls.polled_at, outcome, count(item_no)::int AS fetched,
       (count(item_no) - count(problem))::int AS published
FROM polls LEFT JOIN items USING (poll_id) GROUP BY ALL"""

FEED_REJECTS = f"""
WITH {_ITEMS_CTE}
SELECT poll_id, item_no, problem AS reason FROM items WHERE problem IS NOT NULL
UNION ALL SELECT poll_id, -1, outcome FROM polls WHERE outcome <> 'ok'"""

POLL_OVERLAP = f"""
WITH {_ITEMS_CTE},
good AS (
    SELECT poll_id, source,
           row_number() OVER (PARTITION BY source ORDER BY polled_at, poll_id) AS turn
    FROM polls WHERE outcome = 'ok'),
sightings AS (
    SELECT poll_id, turn, lag(turn) OVER (PARTITION BY source, url ORDER BY turn) AS last_turn
    FROM (SELECT DISTINCT poll_id, {strip("url")} AS url FROM items WHERE {has_text("url")})
    JOIN good USING (poll_id))
SELECT poll_id, source, count(sightings.turn)::int AS urls,
       count(*) FILTER (last_turn = good.turn - 1)::int AS repeated_urls,
       (count(sightings.turn) - count(last_turn))::int AS new_urls
FROM good LEFT JOIN sightings USING (poll_id) GROUP BY ALL"""

FEED_OUTAGES = f"""
WITH {_POLLS_CTE},
gaps AS (
    SELECT source, polled_at AS last_good,
           lead(polled_at) OVER (PARTITION BY source ORDER BY polled_at) AS next_good
    FROM (SELECT DISTINCT source, polled_at FROM polls WHERE outcome = 'ok'))
SELECT *, (SELECT count(*) FROM polls
           WHERE polls.source = gaps.source AND polled_at > last_good AND polled_at < next_good
       ) AS failed_polls
FROM gaps WHERE epoch_us(next_good) - epoch_us(last_good) > 60000000"""

_EVENT_ID_DIGEST = (
    "sha256(concat_ws('|', source, epoch_us(polled_at), poll_id, item_no))"
)

PUBLISHED_ARTICLES = f"""
WITH {_ITEMS_CTE}
SELECT poll_id, item_no,
       printf('%s-%s-4%s-8%s-%s', d[1:8], d[9:12], d[13:15], d[16:18], d[19:30]) AS event_id,
       source, strftime(polled_at, '%Y-%m-%dT%H:%M:%SZ') AS fetched_at,
       {strip("headline")} AS headline, nullif(summary, '') AS body, {strip("url")} AS url,
       coalesce(nullif({strip("category")}, ''), 'general') AS category
FROM (SELECT *, {_EVENT_ID_DIGEST} AS d FROM items WHERE problem IS NULL)"""

_TEXTS_CTE = f"""{_ITEMS_CTE}, texts AS (
    SELECT poll_id || '/' || item_no AS id, polled_at AS fetched_at,
           substring({strip("headline")} || ' ' || coalesce(summary, ''), 1, 1000) AS content
    FROM items WHERE problem IS NULL)"""

RUNNING_TOP_ENTITIES_OF_FEED = f"""
WITH {_TEXTS_CTE}, {capitalized_runs("texts")}
{select_top_ten("SELECT entity, count(*) AS total FROM found GROUP BY entity")}"""

TOP_ENTITIES_OF_FEED = f"""
WITH {_TEXTS_CTE}, {GAZETTEER_CTE},
{matches("texts")},
found AS (SELECT DISTINCT id, fetched_at, entity, entity_type FROM matches JOIN texts USING (id)),
totals AS (
    SELECT entity, count(*) AS total FROM {explode_windows("found")}
    WHERE {closed("found")} GROUP BY entity)
{select_top_ten("SELECT * FROM totals")}"""
