"""Entity co-occurrence graph jobs. An edge connects entities that share at least two stories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepulse.operators import cooccurrence, graph
from namepulse.operators.communities import detect_communities
from namepulse.operators.ranking import get_top_rows
from namepulse.sources.tables import load
from namepulse.sources.workspace import Workspace

__all__ = [
    "window_cooccurrence",
    "story_cooccurrence",
    "related_entities",
    "entity_components",
    "entity_hops",
    "entity_pagerank",
    "entity_communities",
]


def _load_story_memberships(
    spark: SparkSession, data_dir: str
) -> tuple[cooccurrence.Memberships, Workspace]:
    workspace = Workspace(spark, "network")
    return (
        cooccurrence.build_story_memberships(
            load(spark, data_dir, "mentions"), workspace
        ),
        workspace,
    )


def window_cooccurrence(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Write the edge table of entity pairs that share at least ``min_shared`` stored windows."""
    workspace = Workspace(spark, "window-edges")
    memberships = cooccurrence.build_window_memberships(
        load(spark, data_dir, "stored_counts"), workspace
    )
    pairs_df = cooccurrence.find_frequent_pairs(memberships, min_shared, workspace)
    return workspace.save(
        pairs_df.withColumnRenamed("shared", "shared_windows"), "edges"
    )


def story_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with its lift, the ratio of observed to expected shared stories."""
    return cooccurrence.build_edges_with_lift(*_load_story_memberships(spark, data_dir))


def related_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's top five neighbors by Jaccard similarity of their story sets."""
    return cooccurrence.find_similar_entities(*_load_story_memberships(spark, data_dir))


def entity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each entity to its connected component."""
    memberships, workspace = _load_story_memberships(spark, data_dir)
    entity_graph = graph.Graph.of_shared_groups(memberships, workspace)
    return graph.connected_components(entity_graph, memberships.groups_per_name())


def entity_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from the most mentioned entity to each reachable entity."""
    story_mentions_df = load(spark, data_dir, "mentions").filter(
        F.col("story_id").isNotNull()
    )
    origin_df = get_top_rows(story_mentions_df.groupBy("entity").count(), "count", 1)
    return graph.compute_hop_distances(
        graph.Graph.of_shared_groups(*_load_story_memberships(spark, data_dir)),
        origin_df,
    )


def entity_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by PageRank in the co-occurrence graph."""
    return graph.pagerank(
        graph.Graph.of_shared_groups(*_load_story_memberships(spark, data_dir))
    )


def entity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group connected entities into communities, each representing a news theme."""
    return detect_communities(
        graph.Graph.of_shared_groups(*_load_story_memberships(spark, data_dir))
    )
