"""Community detection on the entity graph, using a parallel variant of the Louvain method.

Each node moves to the neighbouring community with the largest modularity gain. Each community is
then contracted into one node and the process repeats (Blondel et al., 2008). Modularity compares
edge weights with those expected by chance, so an entity that appears in every story does not merge
all topics into one community.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepulse.operators.graph import Graph
from namepulse.operators.skew import HotKeys


def detect_communities(graph: Graph, min_gain: float = 1e-3) -> DataFrame:
    """Assign each linked ``entity`` a ``community``, named after its highest-strength member.

    A level ends at the first sweep that raises modularity by less than ``min_gain``, and the
    algorithm stops at the first level that no sweep improves. The result is deterministic.
    """
    workspace = graph.workspace
    labels, entity_count, improved = _move_nodes(graph, min_gain)
    members = labels
    while improved:
        graph = _contract_graph(graph, labels)
        labels, _, improved = _move_nodes(graph, min_gain)
        community_mapping = labels.select(
            F.col("entity").alias("community"), F.col("community").alias("next")
        )
        hot_keys = HotKeys.find(members, "community", entity_count)
        relabelled = hot_keys.join(
            members, community_mapping, ["community"], ["entity"]
        ).drop("community")
        members = workspace.save(relabelled.withColumnRenamed("next", "community"))
    summary = members.groupBy("community").agg(
        F.min(F.struct(-F.col("strength"), "entity"))["entity"].alias("leader"),
        F.count("*").alias("community_size"),
    )
    hot_keys = HotKeys.find(members, "community", entity_count)
    return hot_keys.join(members, summary, ["community"], ["entity"]).select(
        "entity", F.col("leader").alias("community"), "community_size"
    )


def _move_nodes(graph: Graph, min_gain: float) -> tuple[DataFrame, int, bool]:
    """Run the local moving phase for one level.

    Return each node's ``community`` and ``strength``, the node count, and whether any sweep raised
    modularity by at least ``min_gain``.
    """
    workspace = graph.workspace
    nodes, metrics = workspace.save_measured(
        graph.edges.groupBy("entity").agg(F.sum("weight").alias("strength")),
        rows=F.count("*"),
    )
    node_count = metrics.get("rows", 0)
    # Every node receives messages from its neighbours, and from itself via a zero-weight self-loop.
    outbound_edges = graph.send(nodes).filter(F.col("entity") != F.col("neighbour"))
    inbound_edges = outbound_edges.select(
        F.col("neighbour").alias("entity"),
        F.col("entity").alias("neighbour"),
        "weight",
        "strength",
    ).union(nodes.select("entity", "entity", F.lit(0), "strength"))
    labels = nodes.withColumn("community", F.col("entity"))
    best_labels = labels
    best_modularity = -math.inf
    improved = False
    while True:
        # A sweep also measures the modularity of its input labels, up to an additive constant.
        next_labels, metrics = workspace.save_measured(
            _run_sweep(graph, inbound_edges, labels, node_count),
            moved=F.count_if("moved"),
            fit=F.sum("fit"),
        )
        modularity = (metrics.get("fit") or 0) / max(graph.total_weight, 1)
        gain = round(modularity - best_modularity, 9)
        if gain > 0:
            workspace.discard(best_labels)
            best_labels, best_modularity = labels, modularity
        improved |= min_gain <= gain < math.inf
        if gain < min_gain or not metrics.get("moved"):
            return (
                best_labels.select("entity", "strength", "community"),
                node_count,
                improved,
            )
        labels = next_labels


def _run_sweep(
    graph: Graph, inbound_edges: DataFrame, labels: DataFrame, node_count: int
) -> DataFrame:
    """Update the community of every node synchronously.

    Nodes only move to communities with a higher total strength (ties broken by label), which
    prevents two nodes from swapping communities.
    """
    community_strengths = labels.groupBy("community").agg(
        F.sum("strength").alias("mass")
    )
    hot_keys = HotKeys.find(labels, "community", node_count)
    messages = hot_keys.join(
        labels.select("entity", "community"),
        community_strengths,
        ["community"],
        ["entity"],
    )
    candidates = (
        graph.send(messages, inbound_edges)
        .groupBy("neighbour", "strength", "community", "mass")
        .agg(
            F.sum("weight").alias("ties"), F.bool_or(F.col("weight") == 0).alias("own")
        )
    )
    strength = F.col("strength")
    is_current = F.col("own")
    other_members_strength = F.col("mass") - F.when(is_current, strength).otherwise(0)
    gain = (
        F.col("ties") - strength / max(graph.total_weight, 1) * other_members_strength
    )
    candidate = F.struct("mass", "community")
    best_candidates = candidates.groupBy(
        F.col("neighbour").alias("entity"), "strength"
    ).agg(
        F.max(F.struct(gain, is_current, candidate.alias("option")))["option"].alias(
            "best"
        ),
        F.max(F.when(is_current, candidate)).alias("current"),
        F.max(F.when(is_current, gain)).alias("fit"),
    )
    return best_candidates.select(
        "entity",
        "strength",
        F.greatest("best", "current")["community"].alias("community"),
        (F.col("best") > F.col("current")).alias("moved"),
        "fit",
    )


def _contract_graph(graph: Graph, labels: DataFrame) -> Graph:
    """Contract each community into one node. Edges within a community become a self-loop."""
    assignments = labels.select("entity", "community")
    partially_labelled_edges = graph.send(assignments).select(
        F.col("neighbour").alias("entity"),
        F.col("community").alias("neighbour"),
        "weight",
    )
    labelled_edges = graph.send(assignments, partially_labelled_edges)
    edges = labelled_edges.groupBy(F.col("community").alias("entity"), "neighbour").agg(
        F.sum("weight").alias("weight")
    )
    return Graph.of_edges(edges, graph.workspace)
