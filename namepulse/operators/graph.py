"""Algorithms on the entity co-occurrence graph: connected components, BFS and PageRank.

Each algorithm iterates joins and aggregations and checkpoints its state to the workspace, so
executor loss only repeats the work since the last checkpoint. Only a few metrics per iteration
are collected to the driver.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepulse.operators.cooccurrence import Memberships, find_frequent_pairs
from namepulse.operators.skew import HotKeys
from namepulse.sources.workspace import Workspace

# Maximum number of PageRank iterations between checkpoints.
_CHECKPOINT_INTERVAL = 8

_EDGES_PER_PARTITION = 1_000_000
_MAX_PARTITIONS = 4096


def explode_bidirectional_edges(src_col: str, dst_col: str) -> Column:
    """Explode an undirected edge into one ``entity``, ``neighbour`` row per direction."""
    return F.inline(
        F.array(
            F.struct(F.col(src_col).alias("entity"), F.col(dst_col).alias("neighbour")),
            F.struct(F.col(dst_col).alias("entity"), F.col(src_col).alias("neighbour")),
        )
    )


@dataclass(frozen=True)
class Graph:
    """A materialized edge list with an ``entity``, ``neighbour``, ``weight`` row per direction."""

    edges: DataFrame
    edge_count: int
    total_weight: int
    hubs: HotKeys
    workspace: Workspace

    @classmethod
    def of_edges(cls, edges: DataFrame, workspace: Workspace) -> Graph:
        saved_edges, metrics = workspace.save_measured(
            edges, rows=F.count("*"), weight=F.sum("weight")
        )
        edge_count = metrics.get("rows", 0)
        hubs = HotKeys.find(saved_edges, "entity", edge_count)
        return cls(saved_edges, edge_count, metrics.get("weight") or 0, hubs, workspace)

    @classmethod
    def of_shared_groups(
        cls, memberships: Memberships, workspace: Workspace, min_shared: int = 2
    ) -> Graph:
        """Connect entities that share at least ``min_shared`` groups, weighted by that count."""
        pairs = find_frequent_pairs(memberships, min_shared, workspace)
        edges = pairs.select(
            explode_bidirectional_edges("entity_a", "entity_b"),
            F.col("shared").alias("weight"),
        )
        return cls.of_edges(edges, workspace)

    @contextmanager
    def bucketed(self) -> Iterator[Graph]:
        """Yield this graph with edges pre-partitioned and cached, so ``send`` shuffles only values.

        Partitions lost with an executor are recomputed from the saved edges.
        """
        edges = self.hubs.bucketed(self.edges, "entity", ["neighbour"]).persist()
        try:
            # Materialize the cache: the planner only sees its partitioning once it is computed.
            edges.count()
            yield replace(self, edges=edges.hint("merge"))
        finally:
            edges.unpersist()

    def send(
        self, vertex_values: DataFrame, edges: DataFrame | None = None
    ) -> DataFrame:
        """Join ``vertex_values`` to the edges on ``entity``, salting high-degree vertices."""
        edges = self.edges if edges is None else edges
        return self.hubs.join(edges, vertex_values, ["entity"], ["neighbour"])


def with_group_size(
    labels: DataFrame, label: str, size: str, workspace: Workspace
) -> DataFrame:
    """Add the entity count per ``label``, handling skew as one may cover most of the graph."""
    labels, metrics = workspace.save_measured(labels, rows=F.count("*"))
    sizes = labels.groupBy(label).agg(F.count("*").alias(size))
    hot_keys = HotKeys.find(labels, label, metrics.get("rows", 0))
    return hot_keys.join(labels, sizes, [label], ["entity"]).select(
        *labels.columns, size
    )


def connected_components(graph: Graph, names: DataFrame) -> DataFrame:
    """Label each ``entity`` in ``names`` with its ``component`` (smallest member) and its size.

    Alternating large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) converge in O(log^2 n) iterations even on a path graph.
    """
    workspace = graph.workspace
    edges = graph.edges.filter(F.col("entity") > F.col("neighbour")).select(
        F.col("entity").alias("high"), F.col("neighbour").alias("low")
    )
    edge_count = graph.edge_count // 2
    # Every component is a star once no vertex has both a smaller neighbour and degree above 1.
    is_inner_vertex = (F.col("lowest") < F.col("entity")) & (F.col("links") > 1)
    while True:
        directed_edges = edges.select(explode_bidirectional_edges("high", "low"))
        min_neighbours = directed_edges.groupBy("entity").agg(
            F.min("neighbour").alias("lowest"), F.count("*").alias("links")
        )
        min_neighbours, metrics = workspace.save_measured(
            min_neighbours, inner=F.count_if(is_inner_vertex)
        )
        if not metrics.get("inner"):
            break
        hubs = HotKeys.find(directed_edges, "entity", 2 * edge_count)
        star_edges = _small_star(_large_star(edges, min_neighbours, hubs), hubs)
        star_edges, metrics = workspace.save_measured(star_edges, rows=F.count("*"))
        workspace.discard(edges, min_neighbours)
        edges = star_edges
        edge_count = metrics.get("rows", 0)
    labels = names.select("entity").join(min_neighbours, "entity", "left")
    labels = labels.select("entity", F.least("entity", "lowest").alias("component"))
    return with_group_size(labels, "component", "component_size", workspace)


def _large_star(
    edges: DataFrame, min_neighbours: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Replace each edge's ``low`` endpoint with the minimum of that vertex and its neighbours."""
    min_by_low = min_neighbours.select(F.col("entity").alias("low"), "lowest")
    joined = hubs.join(edges, min_by_low, ["low"], ["high"])
    return joined.select("high", F.least("low", "lowest").alias("low"))


def _small_star(edges: DataFrame, hubs: HotKeys) -> DataFrame:
    """Connect each vertex and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = hubs.join(edges, min_neighbours, ["high"], ["low"])
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def compute_hop_distances(graph: Graph, origin: DataFrame) -> DataFrame:
    """Run a BFS from ``origin``, returning each ``entity``'s ``hops`` and predecessor ``via``.

    The graph is undirected, so an iteration can only revisit the last two levels and earlier
    levels are never reread. Edges are written partitioned by entity hash, so each iteration
    reads only the partitions that contain frontier vertices.
    """
    workspace = graph.workspace
    num_partitions = min(graph.edge_count // _EDGES_PER_PARTITION + 2, _MAX_PARTITIONS)
    partition_id = F.pmod(F.xxhash64("entity"), F.lit(num_partitions)).cast("int")
    edges = graph.edges.withColumn("part", partition_id)
    path = workspace.path(f"edges-{uuid.uuid4().hex}")
    edges.hint("rebalance", "part").write.partitionBy("part").parquet(path)
    edges = workspace.spark.read.schema(edges.schema).parquet(path)
    levels_dir = f"levels-{uuid.uuid4().hex}"
    entity, via = F.col("entity"), F.col("via")
    null_via = F.lit(None).cast("string").alias("via")
    candidate_cols = [F.col("neighbour").alias("entity"), entity.alias("via")]
    min_via = F.when(F.count("*") == F.count(via), F.min(via)).alias("via")
    frontier, metrics = workspace.save_measured(
        origin.select(entity, null_via),
        f"{levels_dir}/hops=0",
        parts=F.collect_set(partition_id),
    )
    previous_frontier = frontier
    for hops in count(1):
        # Vertices from the last two levels get an extra row with a null via, which excludes them.
        visited = frontier.union(previous_frontier).select(entity, null_via)
        pruned_edges = edges.filter(F.col("part").isin(metrics.get("parts", [])))
        candidates = (
            graph.send(frontier.select(entity), pruned_edges)
            .select(*candidate_cols)
            .union(visited)
        )
        next_frontier = candidates.groupBy(entity).agg(min_via).filter(via.isNotNull())
        next_frontier, metrics = workspace.save_measured(
            next_frontier,
            f"{levels_dir}/hops={hops}",
            parts=F.collect_set(partition_id),
        )
        if not metrics.get("parts"):
            break
        previous_frontier = frontier
        frontier = next_frontier
    reader = workspace.spark.read.schema("entity string, via string, hops int")
    return reader.parquet(workspace.path(levels_dir)).select("entity", "hops", "via")


def _name_id(column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), column)


def _build_unique_id_hasher(names: DataFrame) -> Callable[[str], Column]:
    """Return a 64-bit hash function with no ``entity`` collisions, so IDs need no lookup join."""
    for seed in count():
        id_counts = names.groupBy(_name_id("entity", seed)).count()
        if id_counts.filter(F.col("count") > 1).isEmpty():
            return partial(_name_id, seed=seed)


def pagerank(graph: Graph, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Compute weighted PageRank: ``entity``, ``links`` and a ``score`` accurate to ``tolerance``.

    The graph is symmetric, so Chebyshev acceleration applies and saves two thirds of the
    iterations. Ranks are scores scaled by the vertex count N. Convergence is tested with a bound
    on every vertex's relative error: if each residual is at most r * (1 + strength / c), for any
    constant c, then each error is at most r * (rank + strength / c) / (1 - damping). Iterations
    shuffle vertex state keyed by ID, never the edges.
    """
    workspace = graph.workspace
    vertices, metrics = workspace.save_measured(
        graph.edges.groupBy("entity").agg(
            F.count("*").alias("links"), F.sum("weight").alias("strength")
        ),
        rows=F.count("*"),
    )
    vertex_count = metrics.get("rows", 0)
    if not vertex_count:
        return vertices.select(
            "entity", "links", F.lit(None).cast("double").alias("score")
        )

    # Zero-weight self-loops carry each vertex's state forward, so an iteration reads it only once.
    self_loops = vertices.select(
        "entity", F.col("entity").alias("neighbour"), F.lit(0).alias("weight")
    )
    hash_id = _build_unique_id_hasher(vertices)
    id_cols = {endpoint: hash_id(endpoint) for endpoint in ("entity", "neighbour")}
    id_graph = Graph.of_edges(
        graph.edges.unionByName(self_loops).withColumns(id_cols), workspace
    )
    rank = F.col("rank")
    previous_rank = F.col("before")
    updated_rank = F.col("stepped")
    strength = F.col("strength")
    is_self_loop = F.col("weight") == 0
    destination = F.col("neighbour").alias("entity")
    aggregations = [
        (1 - damping + damping * F.sum(rank / strength * F.col("weight"))).alias(
            "stepped"
        ),
        F.max(F.when(is_self_loop, strength)).alias("strength"),
        F.max(F.when(is_self_loop, rank)).alias("before"),
        F.max(F.when(is_self_loop, previous_rank)).alias("two_before"),
    ]

    @cache
    def extrapolate_rank(weight: float) -> Column:
        return weight * updated_rank + (1 - weight) * F.col("two_before")

    relative_strength = strength / (graph.total_weight / vertex_count)
    residual = F.max(F.abs(updated_rank - previous_rank) / (1 + relative_strength))
    min_rank = F.lit(1 - damping)
    amplification = (
        F.max(1 + relative_strength / F.greatest(previous_rank, min_rank)) / min_rank
    )
    error_bound = residual * amplification

    # Warm start: an undamped walk's stationary distribution is proportional to strength, which
    # is already close to the solution.
    initial_rank = 1 - damping + damping * relative_strength
    state = vertices.withColumns(
        {"entity": id_cols["entity"], "rank": initial_rank, "before": initial_rank}
    )
    weights = _generate_chebyshev_weights(damping)
    num_iterations = _CHECKPOINT_INTERVAL
    with id_graph.bucketed() as bucketed_graph:
        while num_iterations:
            previous_checkpoint = state
            for weight in islice(weights, num_iterations):
                state = (
                    bucketed_graph.send(state).groupBy(destination).agg(*aggregations)
                )
                state = state.withColumn("rank", extrapolate_rank(weight))
            state, metrics = workspace.save_measured(state, error=error_bound)
            workspace.discard(previous_checkpoint)
            num_iterations = _estimate_steps_to_checkpoint(
                metrics["error"] / (tolerance * (1 - tolerance)), damping
            )
    scores = state.select(
        F.col("entity").alias("id"), (updated_rank / vertex_count).alias("score")
    )
    return (
        vertices.select("entity", "links", id_cols["entity"].alias("id"))
        .join(scores, "id")
        .drop("id")
    )


def _estimate_steps_to_checkpoint(error_ratio: float, spectral_radius: float) -> int:
    """Estimate iterations until the next checkpoint from the ratio of error to allowed error."""
    if error_ratio <= 1:
        return 0
    reduction_per_step = (1 + math.sqrt(1 - spectral_radius**2)) / spectral_radius
    return min(
        math.ceil(math.log(error_ratio, reduction_per_step)) + 1, _CHECKPOINT_INTERVAL
    )


def _generate_chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield Chebyshev weights, rounded up so they soon repeat and Spark reuses generated code."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield math.ceil(weight * 100) / 100
