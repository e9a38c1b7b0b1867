"""Compare each distributed algorithm with a brute-force reference implementation."""

import json
import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, row_number

from tests.support import collect_rows
from tillhouse.operators import similarity
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import frequent_pairs
from tillhouse.operators.flatten import flatten_json
from tillhouse.operators.frames import literal_rows
from tillhouse.operators.ranking import with_quantile_scores
from tillhouse.operators.running import (
    with_running_aggregates,
    max_before,
    running_count,
    running_min,
    running_sum,
)
from tillhouse.operators.temporal import as_of_join, interval_join, join_effective_rule


@pytest.fixture
def chance():
    return random.Random(11)


def random_date(rng):
    return date(2025, 1, 1) + timedelta(days=rng.randrange(150))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions_across_slices(spark, chance, keys):
    groups = chance.choices(["hot", None, "a", "b"], weights=[6, 1, 1, 1], k=400)
    rows = [
        (group, step, chance.choice([None, -3, 1, 8]))
        for step, group in enumerate(groups)
    ]
    df = literal_rows(spark, "key string, step int, value int", rows)
    aggregates = {
        "total": running_sum("value"),
        "position": running_count(),
        "lowest": running_min("value"),
        "previous": max_before("step"),
    }
    window = Window.partitionBy(*keys).orderBy("step")
    expected_df = df.select(
        "*",
        coalesce(F.sum("value").over(window), lit(0)),
        *(
            function.over(window)
            for function in (row_number(), F.min("value"), lag("step"))
        ),
    )
    assert collect_rows(
        with_running_aggregates(df, keys, ["step"], aggregates, slices=13)
    ) == collect_rows(expected_df)


def test_quantile_scores_use_count_of_strictly_smaller_values(spark, chance):
    values = [chance.choice([0, 0, 0, chance.randint(-9, 9)]) for _ in range(97)]
    df = literal_rows(spark, "value int", [(value,) for value in values])
    expected = [
        (value, 1 + 5 * sum(other < value for other in values) // 97)
        for value in sorted(values)
    ]
    assert (
        collect_rows(with_quantile_scores(df, {"score": col("value")}, levels=5))
        == expected
    )


def test_temporal_joins_handle_overlaps_gaps_and_open_ended_intervals(spark, chance):
    end_dates = [None, date(9999, 12, 31), *(random_date(chance) for _ in range(20))]
    rules = [
        (chance.choice("ab"), rule_id, random_date(chance), chance.choice(end_dates))
        for rule_id in range(30)
    ]
    rules += [
        ("a", 30, None, None),
        (None, 31, date(2025, 1, 1), None),
        ("a", 32, rules[0][2], rules[0][2]),
    ]
    points = [
        (key, date(2024, 12, 25) + timedelta(days=offset))
        for key in "abc"
        for offset in (*range(170), 9000)
    ]
    points += [("a", None), (None, date(2025, 2, 1))]
    rules_df = literal_rows(
        spark, "key string, rule_id int, valid_from date, valid_to date", rules
    )
    points_df = literal_rows(spark, "key string, day date", points)

    def find_matching_rules(key, day):
        return [
            (start, rule_id)
            for rule_key, rule_id, start, end in rules
            if key
            and key == rule_key
            and day
            and start
            and start <= day <= (end or day)
        ]

    joined_df = interval_join(
        points_df, rules_df, ["key"], "day", "valid_from", "valid_to"
    )
    expected_matches = sorted(
        (*point, rule_id)
        for point in points
        for _, rule_id in find_matching_rules(*point)
    )
    assert collect_rows(joined_df, "key", "day", "rule_id") == expected_matches
    expected_effective = [
        (*point, max(find_matching_rules(*point), default=(None, None))[1])
        for point in points
    ]
    assert Counter(
        collect_rows(join_effective_rule(points_df, rules_df, ["key"], "day"))
    ) == Counter(expected_effective)


def test_as_of_join_uses_latest_change_even_if_value_is_null(spark, chance):
    changes = {
        (chance.choice("ab"), random_date(chance)): chance.choice([None, 1, 2, 3])
        for _ in range(25)
    }
    points = sorted(
        [*changes, *((chance.choice("abc"), random_date(chance)) for _ in range(200))]
    )

    def get_value_as_of(key, day):
        return changes.get(
            max(
                (change for change in changes if change[0] == key and change[1] <= day),
                default=None,
            )
        )

    changes_df = literal_rows(
        spark,
        "key string, since date, value int",
        [(*change, changes[change]) for change in changes],
    )
    joined_df = as_of_join(
        literal_rows(spark, "key string, day date", points),
        changes_df,
        ["key"],
        "day",
        "since",
    )
    assert collect_rows(joined_df) == [
        (*point, get_value_as_of(*point)) for point in points
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark, chance):
    edges = [
        *pairwise(chance.sample(range(150), 150)),
        *((999, node) for node in range(500, 800)),
        (5000, 5000),
    ]
    edges += [
        (chance.randrange(200, 400), chance.randrange(200, 400)) for _ in range(150)
    ]
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        collect_rows(
            connected_components(literal_rows(spark, "node int, parent int", edges))
        )
        == expected
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    "pieces", [pieces for _, pieces in similarity.PIECES_BY_BLOCK_SIZE]
)
def test_finds_all_similar_pairs_for_each_segmentation(
    spark, chance, monkeypatch, pieces
):
    monkeypatch.setattr(similarity, "PIECES_BY_BLOCK_SIZE", ((2, pieces),))
    alphabet, words = "abé\U0001f3bf", set()
    for length in range(18):
        word = "".join(chance.choices(alphabet, k=length))
        for _ in range(12):
            edit_pos = chance.randint(0, len(word))
            word = (
                word[:edit_pos]
                + chance.choice(["", *alphabet])
                + word[edit_pos + chance.randint(0, 1) :]
            )
            words.add(word)
    distances = {pair: edit_distance(*pair) for pair in combinations(sorted(words), 2)}
    words_df = literal_rows(
        spark, "block int, word string", [*((1, word) for word in words), (2, "a")]
    )
    pairs = collect_rows(similarity.find_similar_text_pairs(words_df, "block", "word"))
    actual = [(*sorted(pair), distance) for _, *pair, distance in pairs]
    assert sorted(actual) == [
        (*pair, distance) for pair, distance in distances.items() if distance <= 2
    ]


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_does_not_truncate_large_baskets(spark, chance, min_baskets):
    sizes = [40, 38, 30, 25, *chance.choices(range(1, 6), k=60)]
    baskets = [sorted(chance.sample(range(40), size)) for size in sizes]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = literal_rows(spark, "basket int, item int", rows)
    expected = sorted(
        (a, b, support[a], support[b], count)
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )
    assert collect_rows(frequent_pairs(items_df, min_baskets, tile_size=4)) == expected


def test_flatten_json_handles_arbitrary_nesting(spark):
    nested = {
        "a": [{"b": {"c": [[{"d": {"e": 1.5}}]]}}, None],
        "empty": {},
        "none": [],
        "flag": False,
        "text": "1",
    }
    documents = [
        (1, json.dumps(nested)),
        (2, '{"x": 1, "x": 2}'),
        (3, '{"x": 1'),
        (4, "[1]"),
        (5, None),
    ]
    assert collect_rows(
        flatten_json(
            literal_rows(spark, "id int, document string", documents), "id", "document"
        )
    ) == [
        (1, "a[0].b.c[0][0].d.e", "number", None, 1.5),
        (1, "a[1]", "null", None, None),
        (1, "flag", "boolean", "false", None),
        (1, "text", "string", "1", None),
        (2, "x", "number", None, 2.0),
    ]
