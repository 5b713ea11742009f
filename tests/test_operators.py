"""Test the generic operators against plain Python on small, deliberately skewed inputs."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, least, lit

from shoalbook.operators.components import connected_components
from shoalbook.operators.joins import join_null_safe, flag_lookup_matches
from shoalbook.operators.numbering import consecutive_ids, increasing_ids
from shoalbook.operators.ordered import forward_fill, build_scd2_versions
from shoalbook.operators.rows import first_per_key, latest_per_key, update_where
from shoalbook.operators.similarity import fuzzy_join
from shoalbook.operators.skew import find_hot_keys
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.tables import january_day, make_df


@pytest.fixture(scope="module")
def many_partitions(spark):
    """Return a session with AQE coalescing disabled so operators run on multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_latest_and_first_per_key_preserve_nulls(spark):
    df = make_df(
        spark, "value, key, at int", ("a", "k", 1), (None, "k", 2), ("c", None, 3)
    )
    assert_same_rows(
        latest_per_key(df, ["key"], ["at"]), [(None, "k", 2), ("c", None, 3)]
    )
    assert_same_rows(
        first_per_key(df, ["key"], ["at"]), [("a", "k", 1), ("c", None, 3)]
    )


def test_update_skips_rows_whose_condition_is_null(spark):
    df = make_df(spark, "key int, tier int", (1, None), (2, 3), (None, 3))
    assert_same_rows(
        update_where(df, col("key") == 1, tier=1), [(1, 1), (2, 3), (None, 3)]
    )


def test_null_keys_match_only_in_null_safe_join(spark):
    df = make_df(spark, "key", ("a",), ("b",), (None,))
    lookup_df = make_df(spark, "key, size int", ("a", 1), (None, 2))
    assert_same_rows(join_null_safe(df, lookup_df, ["key"]), [("a", 1), (None, 2)])
    duplicated_df = lookup_df.union(lookup_df).withColumnRenamed("key", "code")
    flagged_df = flag_lookup_matches(df, duplicated_df, "listed", code=col("key"))
    assert_same_rows(flagged_df, [("a", True), ("b", False), (None, False)])


def test_ids_follow_sort_order_across_partitions(many_partitions):
    df = many_partitions.range(500, numPartitions=7).selectExpr("id * 37 % 500 AS rank")
    numbered_df = consecutive_ids(df, "id", 2**40, ["rank"])
    assert collect_sorted_rows(numbered_df) == [
        (rank, 2**40 + rank) for rank in range(500)
    ]

    ids = [
        row_id
        for _, row_id in collect_sorted_rows(increasing_ids(df, "id", 10, ["rank"]))
    ]
    assert ids == sorted(set(ids)) and ids[0] == 10 and ids[-1] > 510


def test_hot_keys_are_detected_only_in_skewed_columns(spark):
    df = spark.range(30_000).withColumn("key", least("id", lit(20_000)))
    assert find_hot_keys(df, ["id"], min_rows=100) is None
    hot_df = df.filter(find_hot_keys(df, ["key"], min_rows=100))
    assert hot_df.filter("key = 20000").count() == 10_000 and hot_df.count() < 10_050


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_forward_fill_is_independent_of_block_size(many_partitions, block_rows):
    rng = random.Random(1)
    rows, expected = [], []
    for file, length in (("long", 300), ("short", 5), ("blank", 20)):
        last_value = None
        for line in sorted(rng.sample(range(1, 2 * length), length)):
            value = f"v{line}" if file != "blank" and rng.random() < 0.05 else None
            last_value = value or last_value
            rows.append((file, line, value))
            expected.append((file, line, last_value))
    rng.shuffle(rows)
    lines_df = make_df(many_partitions, "file, line int, value", *rows)
    assert_same_rows(
        forward_fill(lines_df, "file", "line", ["value"], block_rows), expected
    )


@pytest.mark.parametrize("hot_rows, block_rows", [(10_000, 5), (50, 1), (50, 16)])
def test_scd2_versions_match_for_hot_and_regular_keys(spark, hot_rows, block_rows):
    rng = random.Random(2)
    keys = ["hot"] * 12 + ["steady"] * 6 + [None] * 6 + ["a", "b"]
    rows = []
    for seq in range(500):
        key = rng.choice(keys)
        value = 1.0 if key == "steady" else rng.choice([1.0] * 8 + [2.0, None, None])
        rows.append((key, january_day(rng.randint(1, 4)), seq, value))

    expected = []
    for key in set(keys):
        history = sorted(row[1:] for row in rows if row[0] == key)
        starts = [
            next(run) for _, run in itertools.groupby(history, key=lambda row: row[2])
        ]
        ends = [start[0] for start in starts[1:]] + [None]
        expected += [
            (key, version, start[2], start[0], end)
            for version, (start, end) in enumerate(zip(starts, ends), start=1)
        ]
    events_df = make_df(
        spark, "key, sent timestamp_ntz, number bigint, value double", *rows
    )
    versions_df = build_scd2_versions(
        events_df, ["key"], ["value"], "sent", "number", hot_rows, block_rows
    )
    assert_same_rows(versions_df, expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    nodes = [f"n{n}" for n in rng.sample(range(1000), 200)]
    chain_nodes = nodes[:40]
    star_nodes = nodes[40:140]
    random_nodes = nodes[140:]
    edges = [
        (node, f"chain{i + offset}")
        for i, node in enumerate(chain_nodes)
        for offset in (0, 1)
    ]
    edges += [(node, "star") for node in star_nodes * 2] + [
        (node, None) for node in nodes
    ]
    edges += [
        (rng.choice(random_nodes), f"tangle{rng.randrange(50)}") for _ in range(70)
    ]

    component_by_node = {node: {node} for node in nodes}
    nodes_by_key = defaultdict(list)
    for node, key in edges:
        nodes_by_key[key].append(node)
    del nodes_by_key[None]
    for members in nodes_by_key.values():
        merged = set().union(*(component_by_node[node] for node in members))
        component_by_node.update(dict.fromkeys(merged, merged))

    actual_df = connected_components(
        make_df(spark, "node, key", *edges), "node", "key", "root"
    )
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if len(component) > 1
    ]
    assert_same_rows(actual_df, expected)


def _edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_fuzzy_join_finds_nearest_match_within_limit(spark, limit):
    rng = random.Random(4)

    def generate_strings(count):
        return [
            "".join(rng.choices("abж 🐟", k=rng.randint(0, 8))) for _ in range(count)
        ]

    entries = list(enumerate(generate_strings(120)))
    texts = set(generate_strings(600))
    expected = [(None, None, None)]
    for text in texts:
        distance, entry_id = min(
            (_edit_distance(text, entry), entry_id) for entry_id, entry in entries
        )
        expected.append(
            (text, entry_id, distance) if distance <= limit else (text, None, None)
        )

    df = make_df(spark, "text", *((text,) for text in [*texts, None]))
    lookup_df = make_df(spark, "number int, entry", *entries, (999, None))
    assert_same_rows(fuzzy_join(df, "text", lookup_df, "entry", limit), expected)
