import random
from collections import Counter, defaultdict, deque
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from namepulse.operators import cooccurrence, graph, skew, tile_pairs
from namepulse.operators.communities import detect_communities
from namepulse.plans import network
from tests.helpers import (
    at,
    frame,
    mention,
    sort_rows,
    get_physical_plan,
    rows,
    write_tables,
)


def make_graph(spark, workspace, edges):
    edges_df = frame(spark, "a string, b string, weight bigint", edges)
    return graph.Graph.of_edges(
        edges_df.select(graph.explode_bidirectional_edges("a", "b"), "weight"),
        workspace,
    )


def make_names_df(spark, names):
    return frame(spark, "entity string", [(name,) for name in names])


def generate_random_edges(seed, num_nodes=40, num_samples=45):
    """Generate random weighted edges, plus a hub and two disconnected components."""
    rng = random.Random(seed)
    pairs = {tuple(sorted(rng.sample(range(num_nodes), 2))) for _ in range(num_samples)}
    pairs |= {(7, neighbour) for neighbour in range(8, 20)}
    edges = [(f"n{a}", f"n{b}", rng.choice([2, 2, 3, 50])) for a, b in sorted(pairs)]
    return edges + [("", "é", 2), ("star", "x", 2), ("star", "y", 9), ("star", "z", 2)]


def build_adjacency(edges):
    neighbours = defaultdict(dict)
    for a, b, weight in edges:
        neighbours[a][b] = neighbours[b][a] = weight
    return neighbours


def reference_distances(neighbours, source):
    distances, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for neighbour in neighbours[node].keys() - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def reference_modularity(edges, community_by_node):
    total_weight = sum(weight for _, _, weight in edges)
    internal_weight = sum(
        weight for a, b, weight in edges if community_by_node[a] == community_by_node[b]
    )
    community_degrees = Counter()
    for a, b, weight in edges:
        community_degrees[community_by_node[a]] += weight
        community_degrees[community_by_node[b]] += weight
    return internal_weight / total_weight - sum(
        (d / (2 * total_weight)) ** 2 for d in community_degrees.values()
    )


@pytest.mark.parametrize("min_shared", [2, 3])
def test_frequent_pairs_match_brute_force(spark, workspace, any_skew, min_shared):
    rng = random.Random(min_shared)
    names = ["", "É", *(f"n{n}" for n in range(28))]
    groups = [rng.sample(names, rng.choice([1, 2, 3, 3, 5, 5, 9])) for _ in range(45)]
    groups += [names, names[:20]]
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    records = [
        (group_id, name) for group_id, group in enumerate(groups) for name in group
    ]
    memberships = cooccurrence.Memberships.of(
        frame(spark, "group int, entity string", records * 2), workspace
    )
    assert rows(
        cooccurrence.find_frequent_pairs(memberships, min_shared, workspace)
    ) == sort_rows(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    )


def count_shuffled_rows(plan):
    """Return the total shuffle records written by all exchanges in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    write_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (write_metric.get().value() if write_metric.isDefined() else 0)


def test_dense_groups_are_paired_without_shuffling_their_pairs(spark, workspace):
    records = [(group_id, f"n{n}") for group_id in range(5) for n in range(600)]
    memberships = cooccurrence.Memberships.of(
        frame(spark, "group int, entity string", records), workspace
    )
    counts_df = (
        cooccurrence.find_frequent_pairs(memberships, 3, workspace)
        .groupBy("shared")
        .count()
    )
    assert rows(counts_df) == [(5, 600 * 599 // 2)]
    assert (
        0
        < count_shuffled_rows(counts_df._jdf.queryExecution().executedPlan())
        < 5 * len(records)
    )


@pytest.mark.parametrize("hot_rows", [12, 1000])
def test_pairs_within_and_across_blocks_are_counted_once(
    spark, workspace, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    monkeypatch.setattr(cooccurrence, "BLOCK_ROWS", 100)
    rng = random.Random(5)
    groups = [rng.sample(range(40), rng.randint(1, 20)) for _ in range(40)]
    groups = [sorted(f"n{n}" for n in group) for group in groups]
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))
    records = [
        (group_id, name)
        for group_id, group in enumerate(groups)
        for name in [*group, None]
    ]
    records += [(None, name) for name in groups[0]]
    memberships = cooccurrence.Memberships.of(
        frame(spark, "group int, entity string", records), workspace
    )
    assert rows(
        cooccurrence.find_frequent_pairs(memberships, 3, workspace)
    ) == sort_rows((*pair, count) for pair, count in pair_counts.items() if count >= 3)


@pytest.mark.parametrize("sides", [[0], [-1, 1]])
@pytest.mark.parametrize("min_shared", [2, 3, 4, 31])
def test_tile_pair_counts_match_brute_force_with_small_batches(
    monkeypatch, sides, min_shared
):
    monkeypatch.setattr(tile_pairs, "PORTION_PAIRS", 7)
    rng = random.Random(min_shared)
    side_by_name = {f"n{n}": rng.choice(sides) for n in range(30)}
    groups = [
        sorted(rng.sample(list(side_by_name), rng.choice([1, 2, 5, 9, 25])))
        for _ in range(30)
    ]
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))
    tile = pa.Table.from_pylist(
        [
            {"group_no": group_id, "entity": name, "side": side_by_name[name]}
            for group_id, group in enumerate(groups)
            for name in group
        ]
    )
    actual = [
        (*sorted([row["one"], row["other"]]), row["shared"])
        for batch in tile_pairs.count_pairs_in_tile(tile, min_shared)
        for row in batch.to_pylist()
    ]
    eligible_pairs = {
        (a, b): count
        for (a, b), count in pair_counts.items()
        if side_by_name[a] == -side_by_name[b]
    }
    assert sorted(actual) == sorted(
        (*pair, n) for pair, n in eligible_pairs.items() if n >= min_shared
    )


def test_story_with_200_000_entities_is_counted_without_enumerating_all_pairs(
    spark, workspace
):
    large_story_df = spark.range(200_000).selectExpr(
        "-1 as group", "concat('n', id) as entity"
    )
    small_stories_df = spark.range(200_000).selectExpr(
        "int(id / 2) as group", "concat('n', id) as entity"
    )
    memberships = cooccurrence.Memberships.of(
        large_story_df.union(small_stories_df), workspace
    )
    pairs_df = cooccurrence.find_frequent_pairs(memberships, 2, workspace)
    assert rows(pairs_df.groupBy("shared").count()) == [(2, 100_000)]


def test_connected_components_match_reference_bfs(spark, workspace, any_skew):
    edges = generate_random_edges(1)
    neighbours = build_adjacency(edges)
    names = [*neighbours, "alone"]
    reachable = {name: reference_distances(neighbours, name) for name in names}
    components_df = graph.connected_components(
        make_graph(spark, workspace, edges), make_names_df(spark, names)
    )
    assert rows(components_df) == sort_rows(
        (name, min(reachable[name]), len(reachable[name])) for name in names
    )


def test_long_path_graph_is_one_component(spark, workspace):
    names = [f"n{n:03d}" for n in range(300)]
    path_graph = make_graph(
        spark, workspace, [(a, b, 2) for a, b in zip(names, names[1:])]
    )
    components_df = graph.connected_components(path_graph, make_names_df(spark, names))
    assert rows(components_df.drop("entity").distinct()) == [("n000", 300)]


def test_hop_distances_match_reference_bfs(spark, workspace, any_skew):
    edges = generate_random_edges(2)
    neighbours = build_adjacency(edges)
    hops = reference_distances(neighbours, "n9")
    expected = [
        (
            name,
            level,
            min((n for n in neighbours[name] if hops[n] == level - 1), default=None),
        )
        for name, level in hops.items()
    ]
    source_df = make_names_df(spark, ["n9"])
    assert rows(
        graph.compute_hop_distances(make_graph(spark, workspace, edges), source_df)
    ) == sort_rows(expected)


def test_pagerank_matches_exact_solution_within_tolerance(spark, workspace, any_skew):
    edges = generate_random_edges(3)
    neighbours = build_adjacency(edges)
    names = sorted(neighbours)
    weights = np.array(
        [[neighbours[u].get(v, 0) for u in names] for v in names], dtype=float
    )
    coefficients = np.eye(len(names)) - 0.85 * weights / weights.sum(axis=0)
    exact_ranks = np.linalg.solve(coefficients, np.full(len(names), 0.15 / len(names)))
    ranks = rows(graph.pagerank(make_graph(spark, workspace, edges)))
    assert [row[:2] for row in ranks] == [
        (name, len(neighbours[name])) for name in names
    ]
    assert np.allclose([row[2] for row in ranks], exact_ranks, rtol=1e-3, atol=0)


def test_bucketed_edges_are_not_shuffled_again(spark, workspace, any_skew):
    entity_graph = make_graph(spark, workspace, generate_random_edges(3))
    nodes_df = make_names_df(spark, ["n7", "n9", "star"])
    with entity_graph.bucketed() as bucketed_graph:
        messages_df = bucketed_graph.send(nodes_df)
        plan_above_edge_scan = get_physical_plan(messages_df).partition(
            "InMemoryTableScan"
        )[0]
        assert (
            "SortMergeJoin" in plan_above_edge_scan
            and "Exchange" not in plan_above_edge_scan
        )
        assert rows(messages_df) == rows(entity_graph.send(nodes_df)) != []


def test_pagerank_handles_entity_hash_collisions(spark, workspace, monkeypatch):
    def collide_on_first_seed(column, seed):
        return F.xxhash64(column if seed else F.length(column))

    monkeypatch.setattr(graph, "_name_id", collide_on_first_seed)
    ranks = rows(
        graph.pagerank(make_graph(spark, workspace, [("a", "b", 2), ("b", "c", 2)]))
    )
    assert [row[:2] for row in ranks] == [("a", 1), ("b", 2), ("c", 1)]
    assert [row[2] for row in ranks] == pytest.approx(
        [19 / 74, 36 / 74, 19 / 74], rel=1e-3
    )


def test_detects_planted_communities_despite_shared_hub(spark, workspace, any_skew):
    rng = random.Random(4)
    clusters = [[f"t{cluster_id}-{n}" for n in range(8)] for cluster_id in range(5)]
    edges = [
        (a, b, rng.randint(3, 6))
        for cluster in clusters
        for a, b in combinations(cluster, 2)
        if rng.random() < 0.7
    ]
    edges += [("hub", name, 2) for cluster in clusters for name in cluster]
    edges += [(prev[0], curr[1], 2) for prev, curr in zip(clusters, clusters[1:])]
    assignments = rows(detect_communities(make_graph(spark, workspace, edges)))
    members = defaultdict(set)
    for name, community, _ in assignments:
        members[community].add(name)
    assert sorted(sorted(group - {"hub"}) for group in members.values()) == clusters
    assert all(
        community in members[community] and size == len(members[community])
        for _, community, size in assignments
    )


def test_communities_from_stored_mentions_have_high_modularity(spark, data_dir):
    edges = rows(
        network.story_cooccurrence(spark, data_dir),
        "entity_a",
        "entity_b",
        "shared_stories",
    )
    community_by_node = dict(
        rows(network.entity_communities(spark, data_dir), "entity", "community")
    )
    assert community_by_node.keys() == build_adjacency(edges).keys()
    assert reference_modularity(edges, community_by_node) > 0.6


def test_entities_cooccurring_in_only_one_story_have_no_edges(spark, tmp_path):
    same_story = [
        mention(name, at(n), event_id=f"e{n}", story_id=1)
        for n in range(3)
        for name in "ba"
    ]
    without_story = [
        mention(name, at(), event_id=event) for event in "xy" for name in "ab"
    ]
    input_dir = write_tables(tmp_path, mentions=same_story + without_story)
    assert rows(network.entity_components(spark, input_dir)) == [
        ("a", "a", 1),
        ("b", "b", 1),
    ]
    assert rows(network.entity_hops(spark, input_dir)) == [("a", 0, None)]
    assert rows(network.entity_pagerank(spark, input_dir)) == []
    assert rows(network.entity_communities(spark, input_dir)) == []
