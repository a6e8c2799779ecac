"""Test reports against small tables with hand-computed results. All test data is synthetic."""

from datetime import date

import pytest

from namepulse.plans import counting, dashboard, extraction, network, stories, trends
from tests.helpers import article, at, mention, rows, write_tables

MINUTES_PER_DAY = 24 * 60
ELEVEN_NAMES = [f"N{number:02d}" for number in range(11)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: rows(job(spark, write_tables(tmp_path, **tables)))


def make_tagger_response(event_id, *spans, failure=None):
    return (
        event_id,
        at(),
        [{"span_text": text, "label": label} for text, label in spans],
        failure,
    )


def stored(
    entity, count, emitted_at, start=0, minutes=2, entity_type="ORG", record_id=0
):
    return (
        record_id,
        at(start),
        at(start + minutes),
        entity,
        entity_type,
        count,
        emitted_at,
    )


def test_entity_totals_count_mentions_and_distinct_events_and_stories(run):
    mentions = [
        *[mention("Acme", at(0), event_id="e1", story_id=1)] * 2,
        mention("Acme", at(5), event_id="e2", story_id=1),
        mention("Acme", at(2), event_id="e3"),
        mention("Acme", at(2), "PRODUCT", event_id="e3"),
        mention("ACME", at(9), event_id="e4", story_id=2),
    ]
    assert run(trends.entity_totals, mentions=mentions) == [
        ("ACME", "ORG", 1, 1, 1, at(9), at(9)),
        ("Acme", "ORG", 4, 3, 1, at(0), at(5)),
        ("Acme", "PRODUCT", 1, 1, 0, at(2), at(2)),
    ]


def test_mention_rollup_uses_utc_days_and_counts_distinct_names_across_types(run):
    mentions = [
        mention("A", at(0, -1), event_id="e1"),
        *[mention("A", at(0), event_id="e2")] * 2,
        mention("A", at(0), "GPE", event_id="e2"),
        mention("B", at(60), event_id="e3"),
    ]
    assert run(trends.mention_rollup, mentions=mentions) == [
        ("all", "all", "ALL", 5, 2, 3),
        ("all", "all", "GPE", 1, 1, 1),
        ("all", "all", "ORG", 4, 2, 3),
        ("day", "2023-12-31", "ALL", 1, 1, 1),
        ("day", "2023-12-31", "ORG", 1, 1, 1),
        ("day", "2024-01-01", "ALL", 4, 2, 2),
        ("day", "2024-01-01", "GPE", 1, 1, 1),
        ("day", "2024-01-01", "ORG", 3, 2, 2),
        ("hour", "2023-12-31T23", "ALL", 1, 1, 1),
        ("hour", "2023-12-31T23", "ORG", 1, 1, 1),
        ("hour", "2024-01-01T00", "ALL", 3, 1, 1),
        ("hour", "2024-01-01T00", "GPE", 1, 1, 1),
        ("hour", "2024-01-01T00", "ORG", 2, 1, 1),
        ("hour", "2024-01-01T01", "ALL", 1, 1, 1),
        ("hour", "2024-01-01T01", "ORG", 1, 1, 1),
    ]


def test_trending_entities_rank_by_increase_over_previous_clock_hour(run):
    mentions = [
        mention("A", at(0)),
        mention("A", at(59, 59), "GPE"),
        mention("B", at(0)),
        *(mention(name, at(60)) for name in "AABBBaa"),
        *(mention(name, at(180)) for name in ["B", *ELEVEN_NAMES]),
    ]
    assert run(trends.trending_entities, mentions=mentions) == [
        (at(0), 1, "A", 2, 0, 2),
        (at(0), 2, "B", 1, 0, 1),
        (at(60), 1, "B", 3, 1, 2),
        (at(60), 2, "a", 2, 0, 2),
        *(
            (at(180), rank, name, 1, 0, 1)
            for rank, name in enumerate(["B", *ELEVEN_NAMES[:9]], 1)
        ),
    ]


def test_ambiguous_names_select_most_frequent_type_and_break_ties_alphabetically(run):
    uses_by_name = {
        "Jord": [("PERSON", "e1"), ("GPE", "e1"), ("PERSON", "e2"), ("GPE", "e3")],
        "Vel": [("PRODUCT", "e1")] * 3 + [("ORG", "e2")],
        "Solo": [("ORG", "e1"), ("ORG", "e2")],
    }
    mentions = [
        mention(name, at(), *use) for name, uses in uses_by_name.items() for use in uses
    ]
    assert run(trends.ambiguous_names, mentions=mentions) == [
        ("Jord", "GPE,PERSON", 4, "GPE", 0.5, 1),
        ("Vel", "ORG,PRODUCT", 4, "PRODUCT", 0.75, 0),
    ]


def test_repolling_inflates_mention_rank_but_not_story_rank(run):
    mentions = [
        *(
            mention(name, at(), story_id=story)
            for name in ELEVEN_NAMES
            for story in (1, 2)
        ),
        *[mention("Loud", at(), story_id=1)] * 5,
        *[mention("Storyless", at())] * 9,
    ]
    assert run(trends.repoll_inflation, mentions=mentions) == [
        ("Loud", 5, 1, 1, 12, 5.0),
        *(
            (name, 2, 2, rank + 1, rank, 1.0)
            for rank, name in enumerate(ELEVEN_NAMES[:10], 1)
        ),
    ]


def test_top_entities_by_category_count_each_entity_label_once_per_known_event(run):
    articles = [article(event_id, "h") for event_id in ("e1", "e1", "e2")]
    articles.append(article("e3", "h", source="tidingsapi"))
    responses = [
        make_tagger_response(
            "e1",
            (" acme ", "ORG"),
            ("ACME", "ORG"),
            ("Acme", "PRODUCT"),
            ("Monday", "DATE"),
        ),
        make_tagger_response("e2", ("zed", "PERSON"), ("Bo", "GPE")),
        make_tagger_response("e3", ("Acme", "ORG")),
        make_tagger_response("e3", ("Bo", "GPE"), failure="timeout"),
        make_tagger_response("unknown", ("Bo", "GPE")),
    ]
    assert run(
        trends.top_entities_by_category, articles=articles, model_outputs=responses
    ) == [
        ("quillwire", "general", 1, "Acme", 2),
        ("quillwire", "general", 2, "Bo", 1),
        ("quillwire", "general", 3, "Zed", 1),
        ("tidingsapi", "general", 1, "Acme", 1),
    ]


def test_leader_stories_use_headline_of_latest_event_mentioning_entity(run):
    articles = [
        article("e1", "first", time=at(0), url="u4"),
        article("e2", "latest", time=at(1), url="u4"),
        article("e3", "as late", time=at(1), url="u4"),
        article("e4", "about another", time=at(2), url="u4"),
        *(article(f"in-{url}", "single", url=url) for url in ("u3", "u2", "u1")),
    ]
    responses = [
        make_tagger_response(row[0], ("Bo" if row[0] == "e4" else "Acme", "ORG"))
        for row in articles
    ]
    assert run(
        trends.leader_stories, articles=articles, model_outputs=responses * 2
    ) == [
        ("Acme", 1, "u4", 3, "latest"),
        ("Acme", 2, "u1", 1, "single"),
        ("Acme", 3, "u2", 1, "single"),
        ("Bo", 1, "u4", 1, "about another"),
    ]


def test_story_revisions_treat_null_to_empty_body_and_reverted_text_as_new_versions(
    run,
):
    articles = [
        article("e5", "A", None, at(3)),
        article("e4", "B", "", at(2)),
        article("e3", "A", "", at(2)),
        article("e2", "A", None, at(1)),
        *[article("e1", "A", None, at(0))] * 2,
        article("e6", "A", None, at(0), url="U"),
    ]
    assert run(stories.story_revisions, articles=articles) == [
        ("U", 1, "A", at(0), None, 1),
        ("u", 1, "A", at(0), at(2), 2),
        ("u", 2, "A", at(2), at(2), 1),
        ("u", 3, "B", at(2), at(3), 1),
        ("u", 4, "A", at(3), None, 1),
    ]


def test_dedup_keeps_earliest_event_per_url_and_breaks_ties_by_lexicographic_id(run):
    articles = [
        article("e2", "as early"),
        *[article("e10", "kept")] * 2,
        article("e0", "later", "body", at(1), source="tidingsapi"),
        article("e5", "padded", url="u "),
    ]
    assert run(stories.dedup_articles, articles=articles) == [
        ("u", "e10", "quillwire", at(0), "kept", None, "general", 3),
        ("u ", "e5", "quillwire", at(0), "padded", None, "general", 1),
    ]


def test_deduped_window_counts_include_each_story_once_at_first_fetch_time(run):
    gazetteer = [("acme  corp", "ORG"), ("Bo", "GPE"), ("Monday", "DATE")]
    articles = [
        article("e1", "ACME Corp and acme corp on Monday", time=at(1), url="u1"),
        article("e2", "Bo", time=at(5), url="u1"),
        article("e3", "Acme", "corp", at(0, 59), url="u2"),
    ]
    assert run(
        stories.deduped_window_counts, articles=articles, gazetteer=gazetteer
    ) == [
        (at(-1), at(1), "Acme Corp", "ORG", 1),
        (at(0), at(2), "Acme Corp", "ORG", 2),
        (at(1), at(3), "Acme Corp", "ORG", 1),
    ]


def test_corrected_totals_use_latest_record_per_non_overlapping_window(run):
    counts = [
        stored("A", 5, at(4), record_id=1),
        stored("A", 6, at(4), record_id=2),
        stored("A", 7, None, record_id=3),
        stored("A", 10, at(5), start=1, record_id=4),
        stored("A", 100, at(5), start=2, minutes=0, record_id=5),
        stored("B", 4, at(5), start=1, record_id=6),
        stored("B", None, at(6), start=1, record_id=7),
    ]
    assert run(dashboard.corrected_entity_totals, stored_counts=counts) == [
        ("A", 28, 16, 6),
        ("B", 4, 4, 0),
    ]


def test_leader_timeline_zero_fills_hours_between_first_and_last_valid_record(run):
    counts = [
        stored("A", 3, at(0)),
        stored("A", 2, at(59, 59), entity_type="GPE"),
        stored("B", 4, at(120)),
        stored("A", 50, None),
        stored(None, 50, at(600)),
    ]
    assert run(dashboard.leader_timeline, stored_counts=counts) == [
        ("A", at(0), 5, 5),
        ("A", at(60), 0, 5),
        ("A", at(120), 0, 5),
        ("B", at(0), 0, 0),
        ("B", at(60), 0, 0),
        ("B", at(120), 4, 4),
    ]


def test_daily_leaders_previous_rank_can_exceed_ten_and_is_null_after_missing_day(run):
    counts = [
        *(stored(name, 2, at(0)) for name in ELEVEN_NAMES),
        stored("Late", 1, at(MINUTES_PER_DAY, -1)),
        stored("Late", 9, at(MINUTES_PER_DAY)),
        stored("Late", 1, at(MINUTES_PER_DAY), entity_type="GPE"),
        stored("Late", 50, at(MINUTES_PER_DAY), entity_type="org"),
        stored("Late", 1, at(3 * MINUTES_PER_DAY)),
    ]
    first_day_ranks = enumerate(ELEVEN_NAMES[:10], 1)
    assert run(dashboard.daily_leaders_by_type, stored_counts=counts) == [
        *(
            (date(2024, 1, 1), "ORG", rank, name, 2, None)
            for rank, name in first_day_ranks
        ),
        (date(2024, 1, 2), "GPE", 1, "Late", 1, None),
        (date(2024, 1, 2), "ORG", 1, "Late", 9, 12),
        (date(2024, 1, 4), "ORG", 1, "Late", 1, None),
    ]


def test_daily_index_summary_counts_carryover_and_includes_undated_records(run):
    counts = [
        stored("A", 2, at(0, -1), start=-5),
        stored("A", 3, at(0), start=-2),
        stored("A", 4, at(0), start=-3),
        stored("a", None, at(1), start=-3),
        {"record_id": 1},
    ]
    assert run(dashboard.daily_index_summary, stored_counts=counts) == [
        ("entity-counts-2023.12.31", 1, 1, 1, 2, 0),
        ("entity-counts-2024.01.01", 3, 2, 2, 7, 2),
        ("entity-counts-undated", 1, 0, 0, 0, 0),
    ]


def test_missing_windows_report_contiguous_gaps_across_midnight(run):
    starts = [at(-3), at(-3), at(1, 59), at(2), at(4), None]
    counts = [
        {"record_id": index, "window_start": start}
        for index, start in enumerate(starts)
    ]
    assert run(dashboard.missing_windows, stored_counts=counts) == [
        (at(-2), at(0), 3),
        (at(3), at(3), 1),
    ]


def test_late_mention_is_dropped_from_window_once_watermark_reaches_window_end(run):
    mentions = [
        mention("Newest", at(10), arrived_at=at(10)),
        mention("Old but as early to arrive", at(0), arrived_at=at(10)),
        mention("In windows that end at 9 and 10", at(8, 30), arrived_at=at(11)),
        mention("In windows that end at 4 and 5", at(3), arrived_at=at(11)),
    ]
    assert run(counting.watermark_delay_loss, mentions=mentions) == [
        (0, 0, 2, 4 / 8),
        (30, 1, 1, 3 / 8),
        (60, 1, 1, 3 / 8),
        (120, 0, 1, 2 / 8),
        (300, 0, 1, 2 / 8),
        (900, 0, 0, 0.0),
        (3600, 0, 0, 0.0),
    ]


def test_tumbling_window_counts_assign_each_mention_to_one_window(run):
    mentions = [
        *[mention("A", at(0))] * 2,
        mention("A", at(1, 59.999)),
        mention("A", at(1), "GPE"),
        mention("B", at(2)),
    ]
    assert run(counting.tumbling_window_counts, mentions=mentions) == [
        (at(0), at(2), "A", "GPE", 1, 0.25),
        (at(0), at(2), "A", "ORG", 3, 0.75),
        (at(2), at(4), "B", "ORG", 1, 1.0),
    ]


def test_spellings_group_by_normalized_name_and_break_frequency_ties_lexicographically(
    run,
):
    responses = [
        make_tagger_response(
            "e1", ("ibx", "ORG"), ("ibx", "PRODUCT"), ("IBX", "ORG"), ("IBX", "ORG")
        ),
        make_tagger_response("e2", (" Ibx\u00a0", "ORG"), ("o'varn's", "PERSON")),
        make_tagger_response(
            "e3", (" ", "ORG"), (None, "ORG"), ("ibx", "org"), ("ibx", None)
        ),
        make_tagger_response("e4", ("ibx", "ORG"), failure="timeout"),
    ]
    assert run(extraction.name_spellings, model_outputs=responses) == [
        ("Ibx", 5, 3, "IBX"),
        ("O'Varn'S", 1, 1, "o'varn's"),
    ]


def test_unlisted_entities_include_names_listed_under_a_different_type(run):
    tables = {
        "gazetteer": [(" ACME ", "ORG"), (None, "PRODUCT")],
        "articles": [
            *[article("e1", "h", time=at(1))] * 2,
            article("e2", "h", time=at(0)),
            article("e3", "h", time=at(2), url="v"),
        ],
        "model_outputs": [
            make_tagger_response("e1", ("Acme", "ORG"), ("Acme", "PRODUCT")),
            *(
                make_tagger_response(event_id, ("acme", "PRODUCT"))
                for event_id in ("e2", "e2", "e3")
            ),
            make_tagger_response("unknown", ("Ghost", "ORG")),
        ],
    }
    assert run(extraction.unlisted_entities, **tables) == [
        ("Acme", "PRODUCT", 3, 2, at(0))
    ]


def test_extractor_agreement_only_compares_events_with_successful_tagger_response(run):
    tables = {
        "gazetteer": [("Acme", "ORG"), ("Bo", "GPE")],
        "articles": [
            article("e1", "Acme in Bo"),
            article("e2", "Acme"),
            article("e3", "Acme"),
        ],
        "model_outputs": [
            make_tagger_response("e1", ("acme", "ORG")),
            make_tagger_response("e1", ("ACME", "ORG"), ("Bo", "PERSON")),
            make_tagger_response("e2"),
            make_tagger_response("e3", failure="timeout"),
        ],
    }
    assert run(extraction.extractor_agreement, **tables) == [
        ("GPE", 0, 1, 0),
        ("ORG", 1, 1, 0),
        ("PERSON", 0, 0, 1),
        ("PRODUCT", 0, 0, 0),
    ]


def test_related_entities_are_limited_to_top_five_and_can_be_asymmetric(run):
    story_ids_by_name = {
        "Hub": [*range(16), None, None],
        **{name: [2 * index, 2 * index + 1] for index, name in enumerate("ABCDE")},
        "F": [10, 11, 12],
        "Once": [13, 13, None, None],
    }
    mentions = [
        mention(name, at(), story_id=story)
        for name, ids in story_ids_by_name.items()
        for story in ids
    ]
    assert run(network.related_entities, mentions=mentions) == [
        *((name, 1, "Hub", 2, 2 / 16) for name in "ABCDE"),
        ("F", 1, "Hub", 3, 3 / 16),
        ("Hub", 1, "F", 3, 3 / 16),
        *(("Hub", rank, name, 2, 2 / 16) for rank, name in enumerate("ABCD", 2)),
    ]


def test_article_text_is_truncated_to_1000_code_points(run):
    emoji_text = "\U0001f600" * 999
    articles = [
        *[article("e1", " Head")] * 2,
        article("e2", " ", "\u2003\x1c"),
        article("e3", emoji_text),
        article("e4", emoji_text, "x"),
    ]
    assert run(extraction.article_text, articles=articles) == [
        ("e1", " Head ", 6, False),
        ("e3", f"{emoji_text} ", 1000, False),
        ("e4", f"{emoji_text} ", 1001, True),
    ]
