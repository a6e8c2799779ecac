"""Find pairs of entities that frequently co-occur in stories or time windows."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from namepulse.operators.ranking import get_top_rows_per_group
from namepulse.operators.skew import HotKeys
from namepulse.operators.tile_pairs import TILE_PAIRS_SCHEMA, count_pairs_in_tile
from namepulse.sources.workspace import Workspace, ship_package

# Above this many entities, pair counting is split into tiles that run as separate tasks.
TILE_NAMES = 500
# Approximate maximum number of membership rows per block of entities. A tile holds two blocks.
BLOCK_ROWS = 1_500_000

_MAX_TASKS = 20_000


@dataclass(frozen=True)
class Memberships:
    """Materialized, deduplicated ``group`` and ``entity`` pairs, with each column's hot keys."""

    rows: DataFrame
    hot_groups: HotKeys
    hot_names: HotKeys

    @classmethod
    def of(cls, rows: DataFrame, workspace: Workspace) -> Memberships:
        deduplicated = rows.select("group", "entity").distinct()
        saved, metrics = workspace.save_measured(deduplicated, rows=F.count("*"))
        row_count = metrics.get("rows", 0)
        return cls(
            saved,
            HotKeys.find(saved, "group", row_count),
            HotKeys.find(saved, "entity", row_count),
        )

    def groups_per_name(self) -> DataFrame:
        return self.rows.groupBy("entity").agg(F.count("*").alias("groups"))


def build_story_memberships(mentions: DataFrame, workspace: Workspace) -> Memberships:
    """Return the distinct entities in each story, across all its events and entity types."""
    story_mentions = mentions.filter(F.col("story_id").isNotNull())
    return Memberships.of(
        story_mentions.withColumnRenamed("story_id", "group"), workspace
    )


def build_window_memberships(counts: DataFrame, workspace: Workspace) -> Memberships:
    """Return the distinct entities in each stored window."""
    complete_counts = counts.dropna(subset=["window_start", "window_end", "entity"])
    positive_counts = complete_counts.filter(F.col("mention_count") > 0)
    window = F.struct("window_start", "window_end").alias("group")
    return Memberships.of(positive_counts.select(window, "entity"), workspace)


def find_frequent_pairs(
    memberships: Memberships, min_shared: int, workspace: Workspace
) -> DataFrame:
    """Return exactly the pairs ``entity_a < entity_b`` with ``shared >= min_shared`` groups.

    The number of pairs is quadratic in group size, so pairs are never shuffled. Entities are hashed
    into blocks, and each pair of blocks forms a tile. A tile receives the memberships of its blocks
    for the groups where both are present, which is enough to compute its final counts locally.

    Two hot entities share more groups than would fit in a tile. There are few such pairs, so they
    are counted with a self-join.
    """
    if min_shared < 2:
        raise ValueError(
            "with min_shared below 2, every pair of every group would qualify"
        )
    ship_package(workspace.spark)
    rows = memberships.rows.filter(
        F.col("group").isNotNull() & F.col("entity").isNotNull()
    )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from count_pairs_in_tile(pa.Table.from_batches(batches), min_shared)

    tiled_pairs = _group_by_tile(rows, memberships, workspace).applyInArrow(
        count_pairs, TILE_PAIRS_SCHEMA
    )
    hot_rows = rows.filter(memberships.hot_names.contain("entity"))
    hot_pairs = (
        hot_rows.toDF("group", "one")
        .join(hot_rows.toDF("group", "other"), "group")
        .filter(F.col("one") < F.col("other"))
        .groupBy("one", "other")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )
    return tiled_pairs.union(hot_pairs).select(
        F.least("one", "other").alias("entity_a"),
        F.greatest("one", "other").alias("entity_b"),
        "shared",
    )


def _choose_block_count(rows: DataFrame) -> int:
    """Choose enough blocks for each tile to fit in one task.

    If there are enough entities, also aim for about two tiles per core.
    """
    row_count, entity_count = rows.agg(
        F.count("*"), F.approx_count_distinct("entity")
    ).first()
    blocks_for_parallelism = 2 * math.sqrt(
        rows.sparkSession.sparkContext.defaultParallelism
    )
    return math.ceil(
        max(
            1,
            row_count / BLOCK_ROWS,
            min(blocks_for_parallelism, entity_count / TILE_NAMES),
        )
    )


def _group_by_tile(
    rows: DataFrame, memberships: Memberships, workspace: Workspace
) -> GroupedData:
    """Group ``group_no``, ``entity`` and ``side`` by tile. Hot entities get separate blocks."""
    num_blocks = _choose_block_count(rows)
    block_offset = F.when(
        memberships.hot_names.contain("entity"), num_blocks
    ).otherwise(0)
    rows = rows.withColumn(
        "block", block_offset + F.pmod(F.xxhash64("entity"), F.lit(num_blocks))
    )
    groups = rows.groupBy("group").agg(F.collect_set("block").alias("blocks"))
    groups = workspace.save(
        groups.withColumn("group_no", F.monotonically_increasing_id())
    )
    with_group_ids = memberships.hot_groups.join(rows, groups, ["group"], ["entity"])
    low_block = F.least("block", "facing")
    high_block = F.greatest("block", "facing")
    tile_id = F.shiftright(high_block * (high_block + 1), 1) + low_block
    num_tasks = min(num_blocks * (num_blocks + 1) // 2, _MAX_TASKS)
    return (
        with_group_ids.withColumn("facing", F.explode("blocks"))
        .filter(low_block < num_blocks)
        .select(
            (tile_id % num_tasks).cast("int").alias("task"),
            tile_id.alias("tile"),
            F.signum(F.col("block") - F.col("facing")).cast("tinyint").alias("side"),
            "group_no",
            "entity",
        )
        .repartitionById(num_tasks, "task")
        .groupBy("task", "tile")
    )


def build_story_edges(
    memberships: Memberships, workspace: Workspace, min_shared: int = 2
) -> DataFrame:
    """Return edges with ``shared_stories`` and per-entity totals ``stories_a``, ``stories_b``."""
    edges = find_frequent_pairs(memberships, min_shared, workspace)
    story_counts = memberships.groups_per_name()
    for side, other_side in (("a", "b"), ("b", "a")):
        side_counts = story_counts.toDF(f"entity_{side}", f"stories_{side}")
        edges = memberships.hot_names.join(
            edges, side_counts, [f"entity_{side}"], [f"entity_{other_side}"]
        )
    return edges.select(
        "entity_a",
        "entity_b",
        F.col("shared").alias("shared_stories"),
        "stories_a",
        "stories_b",
    )


def build_edges_with_lift(memberships: Memberships, workspace: Workspace) -> DataFrame:
    """Return ``build_story_edges`` with ``lift``, the observed-to-expected co-occurrence ratio."""
    total_stories = memberships.rows.select("group").distinct().count()
    observed = F.col("shared_stories").cast("double") * total_stories
    expected = F.col("stories_a").cast("double") * F.col("stories_b")
    return build_story_edges(memberships, workspace).withColumn(
        "lift", observed / expected
    )


def find_similar_entities(
    memberships: Memberships, workspace: Workspace, n: int = 5
) -> DataFrame:
    """Return each entity's top ``n`` neighbours by Jaccard similarity of their story sets."""
    intersection_size = F.col("shared_stories")
    union_size = F.col("stories_a") + F.col("stories_b") - intersection_size
    directions = F.array(
        F.struct(F.col("entity_a").alias("entity"), F.col("entity_b").alias("related")),
        F.struct(F.col("entity_b").alias("entity"), F.col("entity_a").alias("related")),
    )
    scored = build_story_edges(memberships, workspace).select(
        F.inline(directions),
        intersection_size,
        (intersection_size / union_size).alias("similarity"),
    )
    most_similar = get_top_rows_per_group(
        scored, ["entity"], "similarity", n, [intersection_size.desc(), "related"]
    )
    return most_similar.select(
        "entity", "rank", "related", "shared_stories", "similarity"
    )
