"""Message fields and table schemas."""

# Fields read from each item in a news API response.
FEED_ITEM_FIELDS = ("headline", "url", "summary", "category")

# Fields of the article and count JSON messages, in serialization order.
ARTICLE_FIELDS = (
    "event_id",
    "source",
    "fetched_at",
    "headline",
    "body",
    "url",
    "category",
)
COUNT_FIELDS = (
    "window_start",
    "window_end",
    "entity",
    "entity_type",
    "count",
    "trigger_at",
)

# Deduplication key for count records, which may be delivered more than once.
COUNT_KEY = ("window_start", "window_end", "entity", "entity_type")

WINDOW_COUNTS_SCHEMA = (
    "window_start timestamp, window_end timestamp, entity string, entity_type string, "
    "mention_count bigint"
)

RECOGNIZER_SPANS_SCHEMA = "array<struct<span_text: string, label: string>>"

# Count messages as stored by the indexing job. Window bounds are kept as the original strings.
INDEXED_COUNTS_SCHEMA = (
    "message_id bigint, window_start string, window_end string, entity string, "
    "entity_type string, mention_count bigint, emitted_at timestamp, index_name string, day date"
)

TABLE_SCHEMAS = {
    "feed_polls": (
        "poll_id bigint, source string, polled_at timestamp, http_status int, payload string"
    ),
    "article_messages": (
        "message_id bigint, partition_no int, arrived_at timestamp, payload binary"
    ),
    "articles": (
        "event_id string, source string, fetched_at timestamp, headline string, body string, "
        "url string, category string"
    ),
    "gazetteer": "surface string, entity_type string",
    "model_outputs": (
        f"event_id string, tagged_at timestamp, spans {RECOGNIZER_SPANS_SCHEMA}, failure string"
    ),
    "annotated_texts": (
        "text_id bigint, content string, "
        "spans array<struct<start_pos: int, end_pos: int, label: string>>"
    ),
    "mentions": (
        "event_id string, story_id bigint, fetched_at timestamp, entity string, "
        "entity_type string, arrived_at timestamp"
    ),
    "count_messages": "message_id bigint, partition_no int, arrived_at timestamp, payload string",
    "stored_counts": (
        "record_id bigint, window_start timestamp, window_end timestamp, entity string, "
        "entity_type string, mention_count int, emitted_at timestamp"
    ),
}
