"""Check that every job expressible in SQL exactly matches its DuckDB reference query."""

import pytest

from namepulse.plans import (
    audits,
    audits_sql,
    counting,
    counting_sql,
    dashboard,
    dashboard_sql,
    extraction,
    extraction_sql,
    feed,
    feed_sql,
    messages,
    messages_sql,
    network,
    network_sql,
    stories,
    stories_sql,
    trends,
    trends_sql,
)
from tests.helpers import assert_matches_sql

JOBS = [
    (feed.feed_items, feed_sql.FEED_ITEMS),
    (feed.poll_stats, feed_sql.POLL_STATS),
    (feed.feed_rejects, feed_sql.FEED_REJECTS),
    (feed.poll_overlap, feed_sql.POLL_OVERLAP),
    (feed.feed_outages, feed_sql.FEED_OUTAGES),
    (feed.ingest_feed_stream, feed_sql.PUBLISHED_ARTICLES),
    (feed.feed_to_top_entities, feed_sql.TOP_ENTITIES_OF_FEED),
    (feed.feed_to_running_top_entities, feed_sql.RUNNING_TOP_ENTITIES_OF_FEED),
    (messages.decode_article_messages, messages_sql.DECODED_ARTICLE_MESSAGES),
    (messages.dead_letter_stream, messages_sql.DEAD_LETTERS),
    (messages.consumer_lag_stream, messages_sql.CONSUMER_LAG),
    (messages.article_violations, messages_sql.ARTICLE_VIOLATIONS),
    (messages.message_field_profile, messages_sql.MESSAGE_FIELD_PROFILE),
    (messages.count_message_violations, messages_sql.COUNT_MESSAGE_VIOLATIONS),
    (extraction.article_text, extraction_sql.ARTICLE_TEXT),
    (extraction.dictionary_mentions, extraction_sql.DICTIONARY_MENTIONS),
    (extraction.dictionary_longest_spans, extraction_sql.LONGEST_SPANS),
    (extraction.text_bound_loss, extraction_sql.TRUNCATION_LOSS),
    (extraction.recognizer_mentions, extraction_sql.RECOGNIZER_MENTIONS),
    (extraction.name_spellings, extraction_sql.ENTITY_SPELLINGS),
    (extraction.merge_entity_aliases, extraction_sql.MERGED_ALIASES),
    (extraction.review_entity_aliases, extraction_sql.REVIEWED_ALIASES),
    (extraction.pluggable_model_mentions, extraction_sql.RULE_MODEL_MENTIONS),
    (extraction.extraction_health, extraction_sql.EXTRACTION_HEALTH),
    (extraction.extractor_agreement, extraction_sql.EXTRACTOR_AGREEMENT),
    (extraction.unlisted_entities, extraction_sql.UNLISTED_ENTITIES),
    (counting.count_entities_stream, counting_sql.CLOSED_DICTIONARY_COUNTS),
    (counting.count_entities_model_stream, counting_sql.CLOSED_RULE_MODEL_COUNTS),
    (counting.replay_entity_counts, counting_sql.FIVE_MINUTE_COUNTS),
    (counting.running_entity_counts_stream, counting_sql.RUNNING_COUNTS),
    (counting.sliding_window_counts, counting_sql.SLIDING_COUNTS),
    (counting.tumbling_window_counts, counting_sql.TUMBLING_COUNTS),
    (counting.watermark_delay_loss, counting_sql.LOSS_BY_DELAY),
    (counting.distinct_event_counts_stream, counting_sql.CLOSED_DISTINCT_COUNTS),
    (counting.resume_counts_after_stop, counting_sql.CLOSED_COUNTS),
    (counting.take_over_counts_stream, counting_sql.COUNTS_ACROSS_CUTOVER),
    (counting.late_mentions_stream, counting_sql.COUNTS_WITHOUT_LATE_ROWS),
    (counting.repair_late_counts_stream, counting_sql.REPAIRED_COUNTS),
    (counting.provisional_counts_stream, counting_sql.PROVISIONAL_COUNTS),
    (trends.entity_totals, trends_sql.ENTITY_TOTALS),
    (trends.mention_rollup, trends_sql.MENTION_ROLLUP),
    (trends.trending_entities, trends_sql.TRENDING_ENTITIES),
    (trends.entity_bursts, trends_sql.ENTITY_BURSTS),
    (trends.trailing_hour_leaders, trends_sql.TRAILING_HOUR_TOP_ENTITIES),
    (trends.ambiguous_names, trends_sql.AMBIGUOUS_ENTITIES),
    (trends.repoll_inflation, trends_sql.REPOLL_INFLATION),
    (trends.top_entities_by_category, trends_sql.TOP_ENTITIES_BY_CATEGORY),
    (trends.leader_stories, trends_sql.TOP_ENTITY_STORIES),
    (trends.window_leaders_stream, trends_sql.WINDOW_TOP_ENTITIES),
    (trends.new_entities_stream, trends_sql.FIRST_MENTIONS),
    (trends.entity_episodes_stream, trends_sql.CLOSED_SESSIONS),
    (stories.dedup_articles, stories_sql.FIRST_EVENTS),
    (stories.deduped_window_counts, stories_sql.STORY_WINDOW_COUNTS),
    (stories.story_revisions, stories_sql.STORY_REVISIONS),
    (stories.dedup_articles_stream, stories_sql.SESSION_STARTS),
    (stories.upsert_stories_stream, stories_sql.CURRENT_STORIES),
    (stories.match_recognizer_answers_stream, stories_sql.ON_TIME_PREDICTIONS),
    (dashboard.top_entities_dashboard, dashboard_sql.TOP_ENTITIES),
    (dashboard.top_entities_in_range, dashboard_sql.TOP_ENTITIES_IN_RANGE),
    (dashboard.top_merged_entities, dashboard_sql.TOP_MERGED_ENTITIES),
    (dashboard.index_counts_stream, dashboard_sql.INDEXED_COUNTS),
    (dashboard.live_top_entities_stream, dashboard_sql.LIVE_TOP_ENTITIES),
    (dashboard.moving_top_entities_stream, dashboard_sql.MOVING_TOP_ENTITIES),
    (dashboard.graph_load_stream, dashboard_sql.ENTITY_DEGREES),
    (dashboard.daily_index_summary, dashboard_sql.DAY_SUMMARIES),
    (dashboard.compact_stored_counts, dashboard_sql.COMPACTED_COUNTS),
    (dashboard.expire_stored_counts, dashboard_sql.STORE_AFTER_RETENTION),
    (dashboard.upsert_count_messages, dashboard_sql.MERGED_COUNTS),
    (dashboard.corrected_entity_totals, dashboard_sql.CORRECTED_TOTALS),
    (dashboard.leader_timeline, dashboard_sql.TOP_ENTITY_TIMELINE),
    (dashboard.daily_leaders_by_type, dashboard_sql.DAILY_TOP_ENTITIES),
    (dashboard.missing_windows, dashboard_sql.MISSING_WINDOWS),
    (network.window_cooccurrence, network_sql.WINDOW_PAIRS),
    (network.story_cooccurrence, network_sql.STORY_PAIRS),
    (network.related_entities, network_sql.RELATED_ENTITIES),
    (network.entity_components, network_sql.COMPONENTS),
    (network.entity_hops, network_sql.HOPS),
    (audits.publishing_lag, audits_sql.PUBLISHING_LAG),
    (audits.index_reconciliation, audits_sql.RECONCILIATION),
    (audits.gazetteer_problems, audits_sql.GAZETTEER_PROBLEMS),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert assert_matches_sql(job(spark, data_dir), sql, data_dir) > 0
