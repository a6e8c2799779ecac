"""Default settings shared by the jobs. Each can be overridden with a keyword argument."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

# Entity types to count: organizations, people, places and products.
ENTITY_TYPES = ("ORG", "PERSON", "GPE", "PRODUCT")

# Topics that connect the pipeline stages.
ARTICLES_TOPIC = "raw-articles"
FEED_REJECTS_TOPIC = "feed-rejects"
CLEAN_ARTICLES_TOPIC = "raw-articles-clean"
DEAD_LETTER_TOPIC = "raw-articles-dlq"
COUNTS_TOPIC = "entity-counts"
RUNNING_COUNTS_TOPIC = "entity-running-counts"

NEWS_SOURCES = ("quillwire", "tidingsapi")
DEFAULT_CATEGORY = "general"
POLL_INTERVAL = timedelta(seconds=10)

# Maximum article length for entity extraction, in code points. None disables truncation.
MAX_TEXT_CHARS = 1000

TOP_N = 10


@dataclass(frozen=True)
class Windowing:
    """Settings for epoch-aligned event-time windows of ``length`` that start every ``slide``.

    ``delay`` is the watermark delay: how long a stream keeps a window open after its end.
    It defaults to the window length.
    """

    length: timedelta = timedelta(minutes=2)
    slide: timedelta = timedelta(minutes=1)
    delay: timedelta | None = None

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length:
            raise ValueError("the slide must be positive and no longer than the window")
        if self.delay is None:
            object.__setattr__(self, "delay", self.length)
        if self.delay < timedelta(0):
            raise ValueError("the delay must not be negative")
