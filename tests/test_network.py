from collections import Counter, defaultdict
from itertools import product

import pytest

from eventpulse.network import core, queries, sql
from eventpulse.network.communities import find_communities
from eventpulse.network.components import connected_components
from eventpulse.network.graph import build_network
from eventpulse.operators.lineage import materialize_and_measure
from eventpulse.session import configured
from tests.duck import assert_matches_sql, to_sorted_rows
from tests.rows import event


def build_adjacency(data) -> dict[tuple, set[tuple]]:
    adjacency = defaultdict(set)
    for actor, repo in to_sorted_rows(data.events.select("actor_login", "repo_name")):
        if {actor, repo}.isdisjoint({None, "unknown"}):
            adjacency["actor", actor].add(("repo", repo))
            adjacency["repo", repo].add(("actor", actor))
    return adjacency


def compute_reference_components(adjacency) -> list[tuple]:
    rows, unvisited = [], set(adjacency)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += adjacency[node] & unvisited
            unvisited -= adjacency[node]
        repos = [name for node_type, name in component if node_type == "repo"]
        summary = (min(repos), len(repos), len(component) - len(repos))
        rows += [(repo, *summary) for repo in repos]
    return sorted(rows)


def compute_reference_k_core(adjacency, min_degree: int) -> list[tuple]:
    core_nodes = set(adjacency)
    while low_degree_nodes := {
        node for node in core_nodes if len(adjacency[node] & core_nodes) < min_degree
    }:
        core_nodes -= low_degree_nodes
    return sorted(
        (*node, len(adjacency[node]), len(adjacency[node] & core_nodes))
        for node in core_nodes
    )


def modularity(adjacency, community_by_node) -> float:
    volumes, internal_degree = Counter(), 0
    for node, neighbors in adjacency.items():
        volumes[community_by_node[node]] += len(neighbors)
        internal_degree += sum(
            community_by_node[neighbor] == community_by_node[node]
            for neighbor in neighbors
        )
    total_degree = volumes.total()
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def make_path_events(length: int) -> list[dict]:
    """Build events for a path graph in which each actor shares a name with one of its repos."""
    edges = product(range(length), (0, 1))
    return [event(None, actor=f"n{n}", repo=f"n{n + offset}") for n, offset in edges]


def make_biclique_events(prefix: str, size: int = 3) -> list[dict]:
    names = [f"{prefix}{n}" for n in range(size)]
    return [
        event(None, actor=actor, repo=repo) for actor, repo in product(names, names)
    ]


def test_components_match_reference_bfs(spark, data):
    components_df = queries.collaboration_components(spark, data.folder)
    assert to_sorted_rows(components_df) == compute_reference_components(
        build_adjacency(data)
    )


@pytest.mark.usefixtures("split_small_keys")
def test_path_split_across_tasks_is_one_component(spark, record):
    data = record(events=make_path_events(150) + make_biclique_events("apart"))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        components_df = connected_components(data.events, edges_at_once=10)
    assert to_sorted_rows(components_df) == compute_reference_components(
        build_adjacency(data)
    )


def test_k_core_matches_reference(spark, data):
    core_df = queries.collaboration_core(spark, data.folder)
    assert to_sorted_rows(core_df) == compute_reference_k_core(build_adjacency(data), 3)


def test_k_core_prunes_long_path_and_keeps_cycle(spark, record):
    data = record(
        events=make_path_events(500)
        + make_biclique_events("n")
        + make_biclique_events("ring", size=2)
    )
    core_df = queries.collaboration_core(spark, data.folder, min_links=2)
    assert to_sorted_rows(core_df) == compute_reference_k_core(build_adjacency(data), 2)
    assert core_df.count() == 6 + 4


def test_k_core_iteration_shuffles_only_removed_edges(
    spark, record, monkeypatch, capsys
):
    plans = []

    def capture_plan_and_materialize(df, **metrics):
        df.explain()
        plans.append(capsys.readouterr().out)
        return materialize_and_measure(df, **metrics)

    monkeypatch.setattr(core, "materialize_and_measure", capture_plan_and_materialize)
    assert (
        core.k_core(
            record(events=make_path_events(8) + make_biclique_events("n")).events,
            min_links=2,
        ).count()
        == 6
    )
    assert len(plans) > 2
    for plan in plans[1:]:
        assert plan.count("Exchange hashpartitioning") == 1
        assert (
            plan.partition("Exchange hashpartitioning")[2].count("LeftSemi, BuildRight")
            == 2
        )


def test_influence_rank_matches_reference_sql(spark, data):
    ranked_df = queries.repo_influence_rank(spark, data.folder)
    assert_matches_sql(ranked_df, sql.INFLUENCE_RANK, data.folder)


def check_communities(data) -> tuple[dict, float]:
    """Validate node degrees and modularity, then return each node's community and the modularity."""
    result = find_communities(build_network(data.events))
    adjacency = build_adjacency(data)
    rows = to_sorted_rows(result.members)
    assert [row[:3] for row in rows] == sorted(
        (*node, len(adjacency[node])) for node in adjacency
    )
    community_by_node = {(node_type, name): label for node_type, name, _, label in rows}
    assert None not in community_by_node.values()
    assert result.modularity == pytest.approx(modularity(adjacency, community_by_node))
    return community_by_node, result.modularity


def test_sparsely_connected_bicliques_are_separate_communities(record):
    events = (
        make_biclique_events("a")
        + make_biclique_events("b")
        + make_biclique_events("c")
        + [event(None, actor="a0", repo="b0")]
    )
    community_by_node, _ = check_communities(record(events=events))
    biclique_labels = {
        (name[0], label) for (_, name), label in community_by_node.items()
    }
    assert len(biclique_labels) == len(set(community_by_node.values())) == 3


@pytest.mark.usefixtures("split_small_keys")
def test_communities_cover_all_nodes_in_edge_case_data(odd):
    assert check_communities(odd)[1] > 0


def test_sample_communities_have_high_modularity(sample):
    assert check_communities(sample("sf0.01"))[1] >= 0.6
