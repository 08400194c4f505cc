"""Test long foreign key chains, cycles and near-duplicate names against plain Python, using synthetic data."""

import random
from collections import defaultdict
from itertools import combinations
from os.path import commonprefix

import pytest

from tablewarden import DatabaseSpec, Field, ForeignKey, TableSpec
from tablewarden.gazetteer import DataFolder
from tablewarden.operators import chains, near_duplicates, portions
from tablewarden.operators.components import connected_components
from tablewarden.plans.quality.spellings import duplicate_city_clusters
from tests.comparing import sort_rows, collect_sorted
from tests.made_up import city, write_tables

PARENT_FK = ForeignKey("up", ("parent",), "node")
NODE_FIELDS = (Field("id", "int"), Field("parent", "int"))
TREE = DatabaseSpec(
    (TableSpec("node", NODE_FIELDS, ("id",), foreign_keys=(PARENT_FK,)),)
)


def find_connected_components(edges):
    """Map each node in the edge list to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        small, large = sorted(
            (components.setdefault(src, {src}), components.setdefault(dst, {dst})),
            key=len,
        )
        if small is not large:
            large |= small
            components.update(dict.fromkeys(small, large))
    return components


def within_one_edit(left, right):
    prefix_len = len(commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def assert_clusters_match_brute_force(spark, data_dir):
    districts = defaultdict(list)
    for row in DataFolder(spark, data_dir).read("city").collect():
        districts[row.country_code, row.district].append(
            (row.id, row.name.strip(" ").lower())
        )
    pairs = (pair for cities in districts.values() for pair in combinations(cities, 2))
    clusters = find_connected_components(
        (left[0], right[0])
        for left, right in pairs
        if within_one_edit(left[1], right[1])
    )
    expected = sort_rows(
        (node, min(members), len(members)) for node, members in clusters.items()
    )
    assert expected
    assert collect_sorted(duplicate_city_clusters(spark, data_dir)) == expected


def test_depth_converges_in_few_iterations_with_long_chain_and_cycles(
    spark, monkeypatch
):
    materialized = []
    materialize = chains.materialize
    monkeypatch.setattr(
        chains, "materialize", lambda df: materialized.append(df) or materialize(df)
    )
    chain = [(node, node - 1) for node in range(1, 301)]
    other_nodes = [
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-4, -1),
        (-5, -5),
        (-6, None),
        (-7, -6),
    ]
    nodes_df = spark.createDataFrame(chain + other_nodes, "id int, parent int")

    depths_df = chains.add_depth_from_missing({"node": nodes_df}, TREE)["node"].select(
        "id", "depth"
    )
    assert dict(depths_df.collect()) == {
        node: node if node > 0 else None for node, _ in chain + other_nodes
    }
    assert len(materialized) < 15


def test_chains_reject_table_with_multiple_foreign_keys(spark):
    multi_fk_spec = DatabaseSpec(
        (TableSpec("node", NODE_FIELDS, ("id",), foreign_keys=(PARENT_FK, PARENT_FK)),)
    )
    with pytest.raises(ValueError, match="several foreign keys"):
        chains.add_depth_from_missing(
            {"node": spark.createDataFrame([], "id int, parent int")}, multi_fk_spec
        )


def test_connected_components_of_shuffled_path_star_and_random_edges(spark):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (400, 400),
    ]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(200)]
    expected = [
        (node, min(members))
        for node, members in find_connected_components(edges).items()
        if node != min(members)
    ]
    assert collect_sorted(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ) == sort_rows(expected)


def test_clusters_in_sample_tables(spark, medium_dir):
    assert_clusters_match_brute_force(spark, medium_dir)


@pytest.mark.usefixtures("as_if_large")
def test_clusters_in_edge_case_tables(spark, hostile_dir):
    assert_clusters_match_brute_force(spark, hostile_dir)


def test_names_match_with_one_edit_at_any_position_but_not_two(spark, tmp_path):
    rng = random.Random(5)
    pairs = []
    for length in (0, 1, 2, 3, 4, 5, 8, 9, 10, 16, 17, 26, 30_000):
        name = "".join(rng.choices("abcé😀", k=length))
        for position in range(length + 1) if length < 100 else (0, 12_345, length - 1):
            head, tail = name[:position], name[position:]
            variants = [
                head + "Z" + tail,
                head + "Z" + tail[1:],
                head + "ZZ" + tail[1:],
                head + tail[1::-1] + tail[2:],
            ]
            pairs += [(name, variant) for variant in variants]
    cities = [
        city(2 * pair_id + offset, name=name, district=str(pair_id))
        for pair_id, pair in enumerate(pairs)
        for offset, name in enumerate(pair)
    ]
    assert_clusters_match_brute_force(spark, write_tables({"city": cities}, tmp_path))


def test_small_district_chunks_are_not_shuffled(spark, small_dir, monkeypatch, capsys):
    monkeypatch.setattr(
        near_duplicates,
        "connected_components",
        lambda edges_df: edges_df.explain() or connected_components(edges_df),
    )
    assert_clusters_match_brute_force(spark, small_dir)
    plan = capsys.readouterr().out
    assert "Window" in plan and "hashpartitioning(context" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_matches_when_districts_and_contexts_exceed_task_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(portions, "ROWS_PER_TASK", 200)
    rng = random.Random(7)
    cjk_chars = [chr(0x4E00 + offset) for offset in range(40)]
    names = [
        ("large", "same surrounding" + "".join(rng.choices(cjk_chars, k=3)))
        for _ in range(250)
    ]
    names += [
        (district, "".join(rng.choices("abcde", k=4)))
        for district in ["large"] * 60 + ["small"] * 25
    ]
    cities = [
        city(city_id, name=name, district=district)
        for city_id, (district, name) in enumerate(names)
    ]
    assert_clusters_match_brute_force(spark, write_tables({"city": cities}, tmp_path))
