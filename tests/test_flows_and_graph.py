import random
import time

import pytest

from lorelake.operators import graph
from lorelake.operators.aliases import match_hints
from lorelake.operators.flows import build_flow_dictionary, mine_flows
from tests.helpers import table_from_columns, rows, table


def run_flow_mining(spark, names, *flows):
    technologies_df = table_from_columns(
        spark, "mart_technology", technology_name=names
    )
    dictionary = build_flow_dictionary(
        technologies_df, table(spark, "technology_alias")
    )
    return mine_flows(
        table_from_columns(spark, "bronze_relation", flow_fragment_raw=flows),
        dictionary,
    )


def make_graph_tables(spark, num_nodes, edges):
    relations = (
        {"source_technology_id": f"T{src}", "target_technology_id": f"T{dst}"}
        for src, dst in edges
    )
    return table(spark, "mart_relation", *relations), table(
        spark, "mart_technology", *[{}] * num_nodes
    )


def compute_hop_distances(origin, edges):
    distances, frontier = {origin: 0}, {origin}
    while frontier:
        depth = max(distances.values()) + 1
        frontier = {dst for src, dst in edges if src in frontier} - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return distances


def test_mentions_prefer_longest_match_and_never_self_overlap(spark):
    result = run_flow_mining(
        spark,
        ["SQL", "Cloud SQL", "aba", "xxab", "sql"],
        "Cloud SQL and mysql",
        "xxababa",
        "xxab aba",
    )
    assert rows(result.mentions()) == [
        ("Cloud SQL and mysql", 1, "T2", "cloud sql"),
        ("Cloud SQL and mysql", 2, "T1", "sql"),
        ("xxab aba", 1, "T4", "xxab"),
        ("xxab aba", 2, "T3", "aba"),
        ("xxababa", 1, "T4", "xxab"),
    ]


def test_only_adjacent_stages_are_linked(spark):
    result = run_flow_mining(
        spark,
        ["aaa", "bbb", "ccc"],
        "AAA/bbb → → bbb + ccc",
        "ccc → ? → aaa",
        "aaa → aaa",
        "aaa →",
        None,
    )
    assert rows(result.edges(), "source_technology_id", "target_technology_id") == [
        ("T1", "T2"),
        ("T1", "T3"),
        ("T2", "T3"),
    ]
    assert rows(result.unresolved(), "extract_record_id", "reason") == [
        ("X2", "NO_ADJACENT_TECHNOLOGY_PAIR"),
        ("X3", "NO_ADJACENT_TECHNOLOGY_PAIR"),
        ("X4", "NO_EXPLICIT_DIRECTION"),
        ("X5", "EMPTY_FLOW"),
    ]


def test_hints_are_scored_and_ties_are_marked_ambiguous(spark):
    names = [
        "R&D Hub",
        "Zephrel Qel",
        "Mart East",
        "Mart West",
        "Vault One",
        "Vault One Max",
        "Services",
    ]
    hints = {
        "a": ["r and d hub"],
        "b": ["Qel Database"],
        "c": ["Mart"],
        "d": ["Vault"],
        "e": ["Unheard"],
    }
    aliases_df = table_from_columns(
        spark, "technology_alias", alias_text=list(hints), hints=list(hints.values())
    )
    assert rows(
        match_hints(
            aliases_df,
            table_from_columns(spark, "mart_technology", technology_name=names),
        )
    ) == [
        ("a", "matched", "R&D Hub", 100),
        ("b", "matched", "Zephrel Qel", 95),
        ("c", "ambiguous", None, 80),
        ("d", "matched", "Vault One", 80),
        ("e", "none", None, None),
    ]


def test_mentions_of_overlapping_and_self_overlapping_terms_match_brute_force(spark):
    rng = random.Random(1)
    terms = sorted(
        {"".join(rng.choices("aab가", k=rng.randint(3, 5))) for _ in range(9)}
    )
    stages = {"".join(rng.choices("aab가", k=40)) for _ in range(200)}
    expected = []
    for stage in stages:
        matched_positions, first_offsets = set(), {}
        for term in sorted(terms, key=lambda term: (-len(term), term)):
            start = stage.find(term)
            while start >= 0:
                if matched_positions.isdisjoint(
                    span := range(start, start + len(term))
                ):
                    matched_positions.update(span)
                    first_offsets.setdefault(term, start)
                start = stage.find(term, span.stop)
        expected += [
            (stage, number, term)
            for number, term in enumerate(
                sorted(first_offsets, key=first_offsets.get), start=1
            )
        ]
    assert rows(
        run_flow_mining(spark, terms, *stages).mentions().drop("technology_id")
    ) == sorted(expected)


def test_stage_with_400_000_occurrences_is_mined_within_a_minute(spark):
    start_time = time.monotonic()
    mentions_df = run_flow_mining(
        spark, ["aaa", "qel", "end"], "qel " * 200_000 + "a" * 200_000 + " end"
    ).mentions()
    assert rows(mentions_df, "mention_number", "matched_term") == [
        (1, "qel"),
        (2, "aaa"),
        (3, "end"),
    ]
    assert time.monotonic() - start_time < 60


def test_reachability_converges_quickly_on_long_cycle_with_shortcuts(
    spark, monkeypatch
):
    edges = [
        *((n, n + 1) for n in range(1, 400)),
        (400, 1),
        (3, 250),
        (260, 100),
        (401, 1),
    ]
    relations_df, technologies_df = make_graph_tables(spark, 402, edges)
    calls, original_closer = [], graph._closer
    monkeypatch.setattr(
        graph, "_closer", lambda *dfs: calls.append(1) or original_closer(*dfs)
    )
    reachable_df = graph.find_downstream_technologies(
        relations_df,
        technologies_df,
        technologies_df.filter("technology_key IN (1, 200, 402)"),
    )
    expected = [
        (f"T{origin}", f"T{n}", hops)
        for origin in (1, 200, 402)
        for n, hops in compute_hop_distances(origin, edges).items()
    ]
    assert rows(reachable_df) == sorted(expected) and len(calls) < 25


def test_reachability_is_unchanged_when_skewed_node_is_salted(spark, monkeypatch):
    monkeypatch.setattr(graph, "ORIGINS_PER_LANE", 4)
    edges = [*((n, 21) for n in range(1, 21)), (21, 22), (21, 23)]
    relations_df, technologies_df = make_graph_tables(spark, 23, edges)
    expected = [
        (f"T{origin}", f"T{n}", hops)
        for origin in range(1, 24)
        for n, hops in compute_hop_distances(origin, edges).items()
    ]
    assert rows(
        graph.find_downstream_technologies(
            relations_df, technologies_df, technologies_df
        )
    ) == sorted(expected)


def test_connected_components_match_brute_force(spark):
    rng = random.Random(2)
    edges = [
        *((n, n + 1) for n in range(1, 60)),
        *((rng.randint(61, 200), rng.randint(61, 200)) for _ in range(80)),
    ]
    undirected_edges = [*edges, *((dst, src) for src, dst in edges)]
    components = {
        n: [f"T{m}" for m in compute_hop_distances(n, undirected_edges)]
        for n in range(1, 201)
    }
    expected = [
        (f"T{n}", min(component), len(component)) for n, component in components.items()
    ]
    assert rows(graph.clusters(*make_graph_tables(spark, 200, edges))) == sorted(
        expected
    )


def test_influence_is_unchanged_when_hub_node_is_salted(spark, monkeypatch):
    tables = make_graph_tables(
        spark, 30, [*((1, n) for n in range(2, 25)), (2, 1), (3, 4)]
    )
    unsalted_scores = dict(rows(graph.influence(*tables, iterations=3)))
    monkeypatch.setattr(graph, "EDGES_PER_LANE", 4)
    assert dict(rows(graph.influence(*tables, iterations=3))) == pytest.approx(
        unsalted_scores
    )
    assert sum(unsalted_scores.values()) == pytest.approx(1)
