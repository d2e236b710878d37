"""Tests for county adjacency and alias graph traversal against Python reference implementations."""

from collections import defaultdict
from itertools import count
from random import Random

from pyspark.sql.functions import col

from tests.building import adjacency_row, fips, create_dataframe, row, ruling, values
from townmark.operators import aliases, geography


def reference_spillover(
    lookup_rows: list[dict], adjacency_rows: list[dict]
) -> list[tuple]:
    codes_by_key = defaultdict(set)
    neighbors = defaultdict(set)
    assignments = []
    for place in lookup_rows:
        key = place["stateabbr"], place["countyfipscode"], place["citynamenorm"]
        codes_by_key[key] |= {place["citycode"]} - {None}
    for a, b in (edge.values() for edge in adjacency_rows):
        neighbors[a].add(b)
        neighbors[b].add(a)
    for round_no in count(1):
        candidates = {
            (state, county, name): {
                code
                for neighbor in neighbors[county]
                for code in codes_by_key.get((state, neighbor, name), ())
            }
            for (state, county, name), codes in codes_by_key.items()
            if not codes
        }
        resolved = {key: codes for key, codes in candidates.items() if len(codes) == 1}
        if not resolved:
            return sorted(assignments)
        codes_by_key.update(resolved)
        assignments += [(*key, *codes, round_no) for key, codes in resolved.items()]


def test_spillover_matches_reference_implementation(spark):
    rng = Random(7)
    adjacency_rows = [
        adjacency_row(n, n + rng.choice([0, 1, 1, 2, -3])) for n in [*range(4, 30)] * 2
    ]
    lookup_rows = [
        row(f"TOWN {town}", rng.choice([None] * 14 + ["0001", "0002"]), county, state)
        for town in range(20)
        for state in ("AA", "BB")
        for county in rng.choices(range(35), k=50)
    ]
    expected = reference_spillover(lookup_rows, adjacency_rows)
    spillover_df = geography.compute_spillover(
        create_dataframe(spark, "place_lookup", *lookup_rows),
        create_dataframe(spark, "county_adjacency", *adjacency_rows),
    )
    assert max(round_no for *_, round_no in expected) > 5
    assert values(spillover_df) == expected


def test_spillover_and_clustering_handle_long_county_chains(spark):
    adjacency_df = create_dataframe(
        spark, "county_adjacency", *(adjacency_row(n + 1, n) for n in range(300))
    )
    counties = [county for county in range(301) if county != 290] + [999]

    spillover_rows = [
        row("ABEL", "0001" if county == 0 else None, county) for county in counties
    ]
    spillover_df = geography.compute_spillover(
        create_dataframe(spark, "place_lookup", *spillover_rows), adjacency_df
    )
    assert values(spillover_df, "countyfipscode", "round_no") == [
        (fips(n), n) for n in range(1, 290)
    ]

    cluster_rows = [row("ABEL", "0001", county) for county in counties]
    clusters_df = geography.cluster_adjacent_counties(
        create_dataframe(spark, "place_lookup", *cluster_rows), adjacency_df
    )
    assert values(
        clusters_df.select("cluster", "cluster_counties", "place_clusters").distinct()
    ) == [
        ("00000", 290, 3),
        ("00291", 10, 3),
        ("00999", 1, 3),
    ]


def reference_alias_resolution(
    edges: list[tuple], name_codes: list[tuple]
) -> list[tuple]:
    coded_names = {name for name, _ in name_codes}
    results = []
    for start in sorted({source for source, _ in edges}):
        hops, frontier = {}, {start}
        for depth in count(1):
            discovered = {
                target for source, target in edges if source in frontier
            } - hops.keys()
            hops |= dict.fromkeys(discovered, depth)
            frontier = discovered - coded_names
            if not frontier:
                break
        codes = {code for name, code in name_codes if name in hops}
        min_hops = min((hops[name] for name in coded_names & hops.keys()), default=None)
        unique_code = min(codes) if len(codes) == 1 else None
        results.append(("AA", start, len(codes), unique_code, min_hops, start in hops))
    return results


def run_alias_resolution(spark, edges: list[tuple], name_codes: list[tuple]):
    rulings_df = create_dataframe(
        spark,
        "name_rulings",
        *(ruling(name, "alias", target) for name, target in edges),
    )
    lookup_df = create_dataframe(
        spark, "place_lookup", *(row(name, code) for name, code in name_codes)
    )
    return aliases.resolve_alias_chains(rulings_df, lookup_df)


def test_alias_resolution_matches_reference_implementation(spark):
    rng = Random(11)

    def random_name(group: int) -> str:
        return f"NAME {group} {rng.randrange(9)}"

    edges = [
        (random_name(group), random_name(group))
        for group in range(60)
        for _ in range(6 + group % 9)
    ]
    name_codes = [
        (random_name(group), rng.choice("123"))
        for group in range(60)
        for _ in range(group % 4)
    ]
    assert values(
        run_alias_resolution(spark, edges, name_codes)
    ) == reference_alias_resolution(edges, name_codes)


def test_alias_resolution_handles_high_degree_node_without_broadcasts(
    spark, as_if_large
):
    edges = [(f"SPOKE {n}", "HUB") for n in range(60)] + [
        ("HUB", f"END {n}") for n in range(20)
    ]
    edges = [*edges, ("END 0", "HUB")]
    name_codes = [("END 1", "0001"), ("END 2", "0001")]
    assert values(
        run_alias_resolution(spark, edges, name_codes)
    ) == reference_alias_resolution(edges, name_codes)


def test_long_chains_and_cycles_do_not_materialize_transitive_closure(
    spark, monkeypatch
):
    row_counts = []
    original_materialize = aliases.materialize

    def materialize_and_count(paths_df):
        paths_df = original_materialize(paths_df)
        row_counts.append(paths_df.count())
        return paths_df

    monkeypatch.setattr(aliases, "materialize", materialize_and_count)
    chain = [(f"CHAIN {n + 1}", f"CHAIN {n}") for n in range(500)]
    cycle = [(f"CIRCLE {n}", f"CIRCLE {(n + 1) % 500}") for n in range(500)]
    resolved_df = run_alias_resolution(spark, chain + cycle, [("CHAIN 0", "0001")])

    assert values(resolved_df.filter(~col("circular")), "hops") == list(range(1, 501))
    assert resolved_df.filter("circular AND codes = 0").count() == 500
    assert len(row_counts) < 30 and max(row_counts) < 20_000
