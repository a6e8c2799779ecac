"""DuckDB reference queries for the jobs in ``plans.network`` that can be expressed in SQL."""

_EDGES_CTE = """
members AS (SELECT DISTINCT story_id, entity FROM mentions WHERE story_id IS NOT NULL),
names AS (SELECT entity, count(*) AS stories FROM members GROUP BY entity),
links AS (
    SELECT one.entity, other.entity AS related, count(*) AS shared_stories
    FROM members AS one JOIN members AS other
        ON one.story_id = other.story_id AND one.entity <> other.entity
    GROUP BY ALL HAVING count(*) >= 2)"""

_EDGES_WITH_TOTALS_JOIN = """
    links JOIN names AS a USING (entity) JOIN names AS b ON b.entity = related"""

WINDOW_PAIRS = """
WITH members AS (
    SELECT DISTINCT window_start, window_end, entity FROM stored_counts WHERE mention_count > 0)
SELECT one.entity AS entity_a, other.entity AS entity_b, count(*) AS shared_windows
FROM members AS one JOIN members AS other USING (window_start, window_end)
WHERE one.entity < other.entity GROUP BY ALL HAVING count(*) >= 3"""

STORY_PAIRS = f"""
WITH {_EDGES_CTE}
SELECT a.entity AS entity_a, related AS entity_b, shared_stories, a.stories AS stories_a,
       b.stories AS stories_b,
       shared_stories * (SELECT count(DISTINCT story_id) FROM members)
           / (a.stories * b.stories) AS lift
FROM {_EDGES_WITH_TOTALS_JOIN} WHERE a.entity < related"""

RELATED_ENTITIES = f"""
WITH {_EDGES_CTE},
scored AS (
    SELECT a.entity, related, shared_stories,
           shared_stories / (a.stories + b.stories - shared_stories) AS similarity
    FROM {_EDGES_WITH_TOTALS_JOIN})
SELECT entity,
       row_number() OVER (
           PARTITION BY entity ORDER BY similarity DESC, shared_stories DESC, related)::int AS rank,
       related, shared_stories, similarity
FROM scored QUALIFY rank <= 5"""

COMPONENTS = f"""
WITH RECURSIVE {_EDGES_CTE},
reach AS (
    SELECT entity AS start, entity FROM names
    WHERE NOT EXISTS (
        SELECT 1 FROM links WHERE links.entity = names.entity AND related < names.entity)
    UNION SELECT start, related FROM reach JOIN links USING (entity) WHERE related > start)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size
FROM (SELECT entity, min(start) AS component FROM reach GROUP BY entity)"""

HOPS = f"""
WITH RECURSIVE {_EDGES_CTE},
origin AS (
    SELECT entity FROM mentions WHERE story_id IS NOT NULL
    GROUP BY entity ORDER BY count(*) DESC, entity LIMIT 1),
reached (entity, hops, via) USING KEY (entity) AS (
    SELECT entity, 0, NULL::varchar FROM origin
    UNION ALL
    SELECT related, min(hops) + 1, min(entity) FROM reached JOIN links USING (entity)
    WHERE related NOT IN (SELECT entity FROM recurring.reached) GROUP BY related)
SELECT * FROM reached"""
