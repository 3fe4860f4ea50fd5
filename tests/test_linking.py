"""Test gaps-and-islands, graph operators and feed grouping against brute-force results."""

import json
import random
from datetime import datetime
from itertools import groupby, pairwise

import pytest

from jsonquay.operators import feed_groups
from jsonquay.operators.graph import connected_components, find_roots
from jsonquay.operators.stretches import _find_islands_within_partitions, find_islands
from jsonquay.queries.schemas import group_feeds_by_schema
from jsonquay.session import create_local_dataframe
from tests.helpers import row_multiset, write_snapshot
from tests.model import ReferenceModel


@pytest.mark.parametrize("slices", [1, 7, 90])
def test_islands_are_independent_of_partition_boundaries(spark, slices):
    rng, rows = random.Random(slices), []
    for key, length in enumerate([1, 2, 300, 1, 5, 120, 3]):
        value = None
        for tick in range(length):
            if rng.random() < (0.03 if tick < 150 else 0.7):
                value = rng.choice([None, "", "a", "b"])
            rows.append((key, value, tick))
    expected = []
    for key, history in groupby(rows, key=lambda row: row[0]):
        starts = [
            next(island)[1:] for _, island in groupby(history, key=lambda row: row[1])
        ]
        for island_no, ((value, start), (_, end)) in enumerate(
            pairwise([*starts, (None, None)]), 1
        ):
            expected.append((key, value, island_no, start, end))

    input_df = create_local_dataframe(
        spark, rows + rows[::3], "id int, name string, tick int"
    )
    islands_df = find_islands(input_df, "id", "name", ["tick"], slices)
    assert row_multiset(
        islands_df.select("id", "name", "stretch_no", "start.*", "next_start.*")
    ) == row_multiset(expected)


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS k", "id AS v", "id AS tick"
    )
    partition_sizes_df = (
        _find_islands_within_partitions(skewed_df, "k", "v", ["tick"], 30)
        .groupBy("slice")
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 2500


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    parents = {0: None, **{node: node - 1 for node in range(1, 3000)}}
    parents |= {-1: -2, -2: -3, -3: -1, -4: -1, -5: -5}
    roots_df = find_roots(
        create_local_dataframe(spark, parents.items(), "node bigint, parent bigint")
    )
    assert row_multiset(roots_df) == row_multiset(
        (n, 0, n) if n >= 0 else (n, None, None) for n in parents
    )


def test_connected_components_of_long_paths_in_random_order(spark):
    nodes = random.Random(1).sample(range(600), 600)
    paths = [nodes[:400], nodes[400:598], nodes[598:]]
    edges_df = create_local_dataframe(
        spark, [edge for path in paths for edge in pairwise(path)], "a int, b int"
    )
    assert row_multiset(connected_components(edges_df)) == row_multiset(
        (n, min(path)) for path in paths for n in path
    )


def test_feed_groups_match_all_pairs_comparison(spark, tmp_path):
    rng = random.Random(5)
    schemas = [rng.sample(range(14), rng.randrange(9)) for _ in range(150)]
    schemas += [range(100 + offset, 110 + offset) for offset in range(25)]
    schemas += [range(200, 210), range(200, 207), range(300, 310), range(300, 306)]
    schemas += [range(1000, 1000 + width) for width in (80, 110, 150, 220)]
    rng.shuffle(schemas)
    lines = [
        (
            i,
            1,
            f"feed {i}",
            datetime(2025, 3, 1),
            json.dumps(dict.fromkeys(field_names)),
        )
        for i, field_names in enumerate(schemas)
    ]
    data_dir = write_snapshot(tmp_path, raw_lines=lines)
    expected = ReferenceModel(data_dir).group_feeds_by_schema()
    assert {1, 2, 25} < {size for *_, size in expected}
    assert row_multiset(group_feeds_by_schema(spark, data_dir)) == row_multiset(
        expected
    )


def test_schema_similarity_join_prunes_most_pairs(spark, monkeypatch):
    rng = random.Random(1)
    candidate_counts = []
    original_linked = feed_groups._linked
    rows = [(sorted(rng.sample(range(40), rng.randint(8, 14))), n) for n in range(2000)]

    def linked_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_linked(candidates_df, *args)

    monkeypatch.setattr(feed_groups, "_linked", linked_spy)
    feed_groups._link_similar_schemas(
        create_local_dataframe(spark, rows, "names array<int>, node int"), 70
    )
    assert sum(candidate_counts) < 2000 * 2000 / 10
