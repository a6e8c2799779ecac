"""Orchestration of the four pipeline stages: ingest, count, index and rank."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from typing import ClassVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from namepulse.operators.aliases import Aliases
from namepulse.operators.extraction import Extractor
from namepulse.operators.ranking import get_top_entities
from namepulse.operators.stored_counts import latest_counts
from namepulse.settings import (
    ARTICLES_TOPIC,
    COUNTS_TOPIC,
    POLL_INTERVAL,
    RUNNING_COUNTS_TOPIC,
    MAX_TEXT_CHARS,
    TOP_N,
    Windowing,
)
from namepulse.sources.daily import is_daily_total, read_counts
from namepulse.sources.landing import Landing
from namepulse.sources.topics import Broker, FolderBroker
from namepulse.streaming.counting import resume_point, start_counting
from namepulse.streaming.indexing import start_echo, start_indexing
from namepulse.streaming.ingest import start_ingest
from namepulse.streaming.lateness import LateMentions
from namepulse.streaming.runner import RunConfig, catch_up, supervise
from namepulse.streaming.running import LatestCounts, start_running_counts


@dataclass
class BasePipeline(ABC):
    """Base pipeline whose stages checkpoint separately and communicate only via topics and tables.

    Any stage can be stopped, restarted or run on another cluster independently. ``home`` is the
    root directory for checkpoints and, by default, for the topics and the counts table. With
    ``drain``, each started stage processes the available data and then stops.
    """

    table_name: ClassVar[str]

    spark: SparkSession
    home: str
    broker: Broker | None = None
    table: str | None = None
    drain: bool = False

    def __post_init__(self) -> None:
        self.broker = self.broker or FolderBroker(self.spark, f"{self.home}/topics")
        self.table = self.table or f"{self.home}/{self.table_name}"

    def run_of(self, stage: str, every: timedelta | None = None) -> RunConfig:
        return RunConfig(f"{self.home}/checkpoints/{stage}", every, self.drain)

    def ingest(
        self,
        polls: Landing | DataFrame,
        every: timedelta | None = POLL_INTERVAL,
        quarantine: bool = False,
    ) -> StreamingQuery:
        return start_ingest(
            polls, self.broker, self.run_of("ingest", every), quarantine
        )

    @abstractmethod
    def count(
        self,
        extractor: Extractor,
        starting: str = "latest",
        max_chars: int | None = MAX_TEXT_CHARS,
    ) -> StreamingQuery:
        """Start the count query. Its first run reads from the ``earliest`` or ``latest`` offset."""

    @abstractmethod
    def index(self) -> StreamingQuery:
        """Store the published counts in ``table``."""

    def _articles(self, config: RunConfig, starting: str) -> DataFrame:
        if starting not in ("earliest", "latest"):
            raise ValueError(f"starting must be earliest or latest, not {starting!r}")
        start_time = config.first_started(self.spark) if starting == "latest" else None
        return self.broker.read_stream(ARTICLES_TOPIC, start_time)

    def run(
        self,
        polls: Landing | DataFrame,
        extractor: Extractor,
        every: timedelta = POLL_INTERVAL,
        max_chars: int | None = MAX_TEXT_CHARS,
    ) -> None:
        """Run ingest, count and index concurrently until stopped or, when draining, caught up.

        The count stage applies backpressure to ingest, so the rate limits of a ``Landing`` also
        bound the count stage's batch and state sizes.
        """
        queries = [replace(self, drain=False).count(extractor, "earliest", max_chars)]
        count_query = queries[0]
        try:
            throttled = replace(
                self, broker=_BackpressurePublisher(self.broker, count_query)
            )
            queries.append(throttled.ingest(polls, every))
            if self.drain:
                queries[-1].awaitTermination()
                catch_up(count_query)
                count_query.stop()
            queries.append(self.index())
            supervise(*queries)
        except StreamingQueryException as error:
            raise count_query.exception() or error from None
        finally:
            for query in queries:
                query.stop()


@dataclass
class Pipeline(BasePipeline):
    """Pipeline for event-time window counts, stored by day. Late mentions are stored separately."""

    table_name: ClassVar[str] = "daily-counts"

    windowing: Windowing = field(default_factory=Windowing)

    @property
    def late(self) -> LateMentions:
        return LateMentions(self.spark, f"{self.home}/late-mentions")

    def count(
        self,
        extractor: Extractor,
        starting: str = "latest",
        max_chars: int | None = MAX_TEXT_CHARS,
    ) -> StreamingQuery:
        config = self.run_of("count")
        messages = self._articles(config, starting)
        return start_counting(
            messages,
            extractor,
            self.broker,
            config,
            self.windowing,
            max_chars,
            self.late,
        )

    def take_over(
        self, extractor: Extractor, name: str, max_chars: int | None = MAX_TEXT_CHARS
    ) -> StreamingQuery:
        """Replace a stopped count job whose checkpoint is lost or used a different window config.

        The new job checkpoints under ``name``; use the same name for every restart.
        """
        config = self.run_of(f"count-{name}")
        messages = self._articles(config, "earliest")
        after = resume_point(self.spark, self.broker, config)
        self.late.hand_over(config, after)
        return start_counting(
            messages,
            extractor,
            self.broker,
            config,
            self.windowing,
            max_chars,
            self.late,
            after,
        )

    def repair(self) -> StreamingQuery:
        return self.late.start_repair(self.run_of("repair"))

    def index(self) -> StreamingQuery:
        messages = self.broker.read_stream(COUNTS_TOPIC)
        return start_indexing(messages, self.table, self.run_of("index"))

    def echo(self, rows: int | None = None) -> StreamingQuery:
        return start_echo(
            self.broker.read_stream(COUNTS_TOPIC), self.run_of("echo"), rows
        )

    def rank(
        self,
        n: int = TOP_N,
        start: datetime | None = None,
        end: datetime | None = None,
        where: Column | None = None,
        latest_only: bool = False,
        repaired: bool = False,
        aliases: Aliases | None = None,
    ) -> DataFrame:
        """Return the top ``n`` entities by counts emitted in ``[start, end)`` that match ``where``.

        With ``latest_only``, counts stored more than once are deduplicated, except on expired days.
        With ``repaired``, counts recovered by ``repair`` are included as if emitted at the end of
        their window. With ``aliases``, entities are aggregated under their canonical names.
        """
        counts = read_counts(self.spark, self.table, start, end)
        if latest_only:
            daily_totals = counts.filter(is_daily_total())
            counts = latest_counts(counts.filter(~is_daily_total())).unionByName(
                daily_totals
            )
        if repaired:
            recovered = self.late.recovered().withColumn(
                "emitted_at", F.col("window_end")
            )
            if start is not None:
                recovered = recovered.filter(F.col("emitted_at") >= F.lit(start))
            if end is not None:
                recovered = recovered.filter(F.col("emitted_at") < F.lit(end))
            counts = counts.unionByName(recovered, allowMissingColumns=True)
        return get_top_entities(aliases.apply(counts) if aliases else counts, n, where)


@dataclass
class RunningPipeline(BasePipeline):
    """Pipeline that upserts running counts. There are no windows, so no data is late.

    With ``echo``, every record is printed as it is stored.
    """

    table_name: ClassVar[str] = "latest-counts"

    echo: bool = False

    def count(
        self,
        extractor: Extractor,
        starting: str = "latest",
        max_chars: int | None = MAX_TEXT_CHARS,
    ) -> StreamingQuery:
        config = self.run_of("running-counts")
        messages = self._articles(config, starting)
        return start_running_counts(messages, extractor, self.broker, config, max_chars)

    def index(self) -> StreamingQuery:
        messages = self.broker.read_stream(RUNNING_COUNTS_TOPIC)
        config = self.run_of("latest-counts")
        return LatestCounts(self.spark, self.table).start(messages, config, self.echo)

    def rank(
        self,
        n: int = TOP_N,
        where: Column | None = None,
        aliases: Aliases | None = None,
    ) -> DataFrame:
        """Return the top ``n`` entities by latest counts matching ``where``, summed over types."""
        counts = LatestCounts(self.spark, self.table).read()
        return get_top_entities(aliases.apply(counts) if aliases else counts, n, where)


@dataclass
class _BackpressurePublisher:
    """Publishes to ``broker``, staying at most two batches ahead of ``consumer``.

    Allowing two lets one batch be prepared while the other is counted.
    """

    broker: Broker
    consumer: StreamingQuery
    published: int = 0

    def publish(self, messages: DataFrame, batch: str | None = None) -> None:
        self.broker.publish(messages, batch)
        self.published += 1
        if self.published % 2 == 0:
            catch_up(self.consumer)
