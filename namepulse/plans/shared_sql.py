"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The queries favor simplicity over scalability so that they serve as an independent check of the
Spark jobs. They read views named after the source tables and return timestamps in UTC.
"""

ENTITY_TYPES_SQL = "('ORG', 'PERSON', 'GPE', 'PRODUCT')"

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_CASED_LETTER_CLASSES = r"\p{Lu}\p{Ll}\p{Lt}"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def has_text(text: str) -> str:
    return f"coalesce({strip(text)} <> '', false)"


def normalized(name: str) -> str:
    collapsed = f"trim(regexp_replace({name}, '{_WHITESPACE_PATTERN}+', ' ', 'g'))"
    segments = f"regexp_extract_all({collapsed}, '[{_CASED_LETTER_CLASSES}]+|[^{_CASED_LETTER_CLASSES}]+')"
    return f"array_to_string(list_transform({segments}, lambda r: upper(r[1]) || lower(r[2:])), '')"


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def parse_fetch_time_sql(text: str) -> str:
    pattern = rf"{_DATE_PATTERN}T{_TIME_PATTERN}(Z|[+-]\d\d(\d\d)?)"
    parsed = to_utc(f"try_cast({text} AS timestamptz)")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {parsed} END"


def parse_count_time_sql(text: str) -> str:
    naive_pattern = rf"{_DATE_PATTERN} {_TIME_PATTERN}(\.\d+)?"
    tz_aware_pattern = rf"{_DATE_PATTERN}T{_TIME_PATTERN}(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return f"""CASE
        WHEN regexp_full_match({text}, '{naive_pattern}') THEN try_cast({text} AS timestamp)
        WHEN regexp_full_match({text}, '{tz_aware_pattern}') THEN {to_utc(f"try_cast({text} AS timestamptz)")}
    END"""


def json_of_type(text: str, json_type: str) -> str:
    return f"CASE WHEN try(json_type({text})) = '{json_type}' THEN {text} END"


def explode_windows(rows: str, minutes: int = 2) -> str:
    """Build a subquery that explodes ``rows`` into ``fetched_at`` windows with a 1-minute slide."""
    return f"""(
        SELECT *, window_start + INTERVAL {minutes} MINUTE AS window_end FROM (
            SELECT *, date_trunc('minute', fetched_at) - to_minutes(back) AS window_start
            FROM {rows}, range({minutes}) AS steps(back)))"""


def closed(rows: str) -> str:
    return f"window_end <= (SELECT max(fetched_at) FROM {rows}) - INTERVAL 2 MINUTE"


def select_top_ten(totals_query: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY total DESC, entity)::int AS rank, entity,
           total::bigint AS total
    FROM ({totals_query}) QUALIFY rank <= 10"""


def matches(texts_table: str, cte_name: str = "matches") -> str:
    """Build a CTE of all gazetteer (``listed``) matches in the ``content`` of each ``id``."""
    return f"""{cte_name} AS (
    SELECT id, first_token, token_count, phrase, entity, entity_type
    FROM (
        SELECT id, position - 1 AS first_token, token_count,
               array_to_string(words[position:position + token_count - 1], ' ') AS phrase
        FROM (SELECT id, words, unnest(range(1, len(words) + 1)) AS position
              FROM (SELECT id, {tokens("content")} AS words FROM {texts_table})) AS starts
        JOIN (SELECT DISTINCT head, token_count FROM listed) AS heads ON words[position] = head
    ) JOIN listed USING (phrase, token_count))"""


GAZETTEER_CTE = f"""listed AS (
    SELECT DISTINCT array_to_string(words, ' ') AS phrase, words[1] AS head,
           len(words) AS token_count, entity, entity_type
    FROM (SELECT {tokens("surface")} AS words, {normalized("surface")} AS entity, entity_type
          FROM gazetteer WHERE entity_type IN {ENTITY_TYPES_SQL})
    WHERE len(words) > 0)"""

EVENTS_CTE = f"""events AS (
    SELECT DISTINCT event_id, event_id AS id, source, {to_utc("fetched_at")} AS fetched_at, headline,
           body, url, category, headline || ' ' || coalesce(body, '') AS full_text,
           substring(headline || ' ' || coalesce(body, ''), 1, 1000) AS content
    FROM articles)"""

MENTIONS_CTE = f"""seen AS (
    SELECT event_id, story_id, {to_utc("fetched_at")} AS fetched_at, entity, entity_type,
           {to_utc("arrived_at")} AS arrived_at
    FROM mentions)"""

STORED_COUNTS_CTE = f"""stored AS (
    SELECT record_id, {to_utc("window_start")} AS window_start, {to_utc("window_end")} AS window_end,
           entity, entity_type, mention_count, {to_utc("emitted_at")} AS emitted_at
    FROM stored_counts)"""

ENTITY_SPANS_CTE = f"""name_spans AS (
    SELECT event_id, span.span_text, {normalized("span.span_text")} AS entity,
           span.label AS entity_type
    FROM (SELECT event_id, unnest(spans) AS span FROM model_outputs WHERE failure IS NULL)
    WHERE span.label IN {ENTITY_TYPES_SQL} AND {has_text("span.span_text")})"""

RECOGNIZED_MENTIONS_CTE = f"""{EVENTS_CTE}, {ENTITY_SPANS_CTE}, recognized AS (
    SELECT * FROM (SELECT DISTINCT event_id, entity, entity_type FROM name_spans)
    JOIN events USING (event_id))"""

ARTICLE_MESSAGES_CTE = f"""sent AS (
    SELECT message_id, {to_utc("arrived_at")} AS arrived_at, payload,
           {json_of_type("text", "OBJECT")} AS doc
    FROM (SELECT *, try(decode(payload)) AS text FROM article_messages))"""

DECODED_ARTICLES_CTE = f"""{ARTICLE_MESSAGES_CTE}, decoded AS (
    SELECT * FROM (
        SELECT message_id, message_id AS id, doc,
               {parse_fetch_time_sql("(doc ->> 'fetched_at')")} AS fetched_at,
               substring(concat_ws(' ', doc ->> 'headline', doc ->> 'body'), 1, 1000) AS content
        FROM sent)
    WHERE fetched_at IS NOT NULL)"""

COUNT_MESSAGES_CTE = f"""sent AS (
    SELECT message_id, {to_utc("arrived_at")} AS arrived_at, doc,
           {parse_count_time_sql("(doc ->> 'window_start')")} AS window_start,
           {parse_count_time_sql("(doc ->> 'window_end')")} AS window_end,
           doc ->> 'entity' AS entity, doc ->> 'entity_type' AS entity_type,
           CASE WHEN regexp_full_match(doc ->> 'count', '-?[0-9]+')
                THEN try_cast(doc ->> 'count' AS int) END AS mention_count,
           {parse_count_time_sql("(doc ->> 'trigger_at')")} AS emitted_at
    FROM (SELECT *, {json_of_type("payload", "OBJECT")} AS doc FROM count_messages))"""


def capitalized_runs(texts_table: str) -> str:
    """Build a CTE that mirrors ``models.capitalized_runs`` on the ``content`` of each ``id``."""
    candidates = r"regexp_extract_all(content, '\p{Lu}\p{L}*( \p{Lu}\p{L}*)*|\p{L}+')"
    return rf"""found AS (
    SELECT DISTINCT id, fetched_at, {normalized("run")} AS entity,
           CASE WHEN split_part(run, ' ', -1) IN ('Bank', 'Group', 'Holdings', 'Labs') THEN 'ORG'
                WHEN len(string_split(run, ' ')) = 2 THEN 'PERSON' END AS entity_type
    FROM (SELECT id, fetched_at, unnest({candidates}) AS run
          FROM {texts_table} WHERE NOT contains(content, '\'))
    WHERE entity_type IS NOT NULL)"""


def aliases(rows: str, weight_expr: str) -> str:
    """Build CTEs that resolve the entity aliases in ``rows``.

    ``names`` weights each entity by the aggregate ``weight_expr``, and ``ends`` maps each entity
    to its canonical name.
    """
    return rf"""
names AS (
    SELECT *, regexp_replace(core, '\p{{L}}', '', 'g') AS digits FROM (
        SELECT entity, entity_type, {weight_expr} AS events,
               regexp_replace(lower(regexp_replace(entity, '[''’]S$', '')),
                              '[^\p{{L}}\p{{N}}]', '', 'g') AS core
        FROM {rows} GROUP BY entity, entity_type)),
pairs AS (
    SELECT one.entity, one.entity_type, other.entity AS target, other.events,
           one.core AS a, other.core AS b,
           len(list_filter(range(1, least(length(a), length(b)) + 1),
                           lambda n: left(a, n) = left(b, n))) AS same
    FROM names AS one JOIN names AS other
      ON one.entity_type = other.entity_type AND one.digits = other.digits
    WHERE abs(length(a) - length(b)) <= 1
      AND (left(a, 3) = left(b, 3) OR right(a, 3) = right(b, 3))),
pointers AS (
    SELECT entity, entity_type, first(target ORDER BY events DESC, target) AS target
    FROM pairs
    WHERE entity = target OR a = b AND a <> '' OR least(length(a), length(b)) >= 8 AND (
        a[same + 2:] IN (b[same + 1:], b[same + 2:]) OR a[same + 1:] = b[same + 2:])
    GROUP BY entity, entity_type),
reached AS (
    SELECT * FROM pointers UNION
    SELECT reached.entity, reached.entity_type, next.target
    FROM reached JOIN pointers AS next
      ON next.entity = reached.target AND next.entity_type = reached.entity_type),
ends AS (
    SELECT entity, entity_type, target AS canonical FROM reached
    SEMI JOIN (SELECT * FROM pointers WHERE entity = target) USING (entity_type, target))"""
