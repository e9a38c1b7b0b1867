import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import executed_plan, collect_rows
from tillhouse.llm.edit_join import (
    passes_sketch_filter,
    projections,
    segment_keys,
    sketch,
    within_edit_distance,
)
from tillhouse.llm.line_dedup import dedup_lines


def distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def is_near_duplicate(left: str, right: str, max_edits: int = 2) -> bool:
    threshold = min(max_edits, len(left) // 10, len(right) // 10)
    return (
        abs(len(left) - len(right)) <= threshold and distance(left, right) <= threshold
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "é", "\U0001f600"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("max_edits", [0, 1, 2, 4])
def test_edit_distance_check_is_exact_and_filters_have_no_false_negatives(
    spark, max_edits
):
    rng = random.Random(max_edits)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 70))) for _ in range(600)]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, max_edits + 3)))
        for text in texts
    ]
    left_col, right_col = col("one"), col("other")
    index_keys = F.slice(
        segment_keys(left_col, F.length(left_col), max_edits), 1, max_edits + 1
    )
    passes_filters = (
        arrays_overlap(
            index_keys, segment_keys(right_col, F.length(right_col), max_edits)
        )
        & passes_sketch_filter(sketch(left_col), sketch(right_col), max_edits)
        & arrays_overlap(
            projections(left_col, max_edits), projections(right_col, max_edits)
        )
    )
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    result = pairs_df.select(
        left_col,
        right_col,
        within_edit_distance(left_col, right_col, max_edits),
        passes_filters,
    )
    for left, right, is_match, is_candidate in result.collect():
        assert is_match == (distance(left, right) <= max_edits), (left, right)
        assert is_candidate or not is_match, (left, right)


def test_projections_tolerate_substitutions_and_separate_templated_lines(spark):
    rng = random.Random(3)

    def mutate(text: str) -> str:
        pos = rng.randrange(len(text))
        return text[:pos] + chr(rng.randint(33, 0x4FF)) + text[pos + 1 :]

    lines = [
        f"Your request has been logged under the reference {rng.getrandbits(128):x}"
        for _ in range(2000)
    ]
    pairs = spark.createDataFrame(
        [(line, mutate(mutate(line))) for line in lines], "one string, other string"
    )
    pairs = pairs.select(
        *(projections(col(name), 2).alias(name) for name in pairs.columns)
    ).collect()
    assert all(set(left_keys) & set(right_keys) for left_keys, right_keys in pairs)
    bucket_sizes = Counter(key for left_keys, _ in pairs for key in left_keys)
    assert sum(size * (size - 1) // 2 for size in bucket_sizes.values()) < len(lines)


@pytest.mark.parametrize("crowd", [3, 4096])
def test_line_dedup_matches_brute_force(spark, crowd):
    rng = random.Random(1)
    templates = [
        generate_text(seed, n_words).replace(" ", "_")
        for seed, n_words in enumerate([1, 3, 5, 6, 8, 9])
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                apply_random_edits(rng, rng.choice(templates), rng.randint(0, 4))
                for _ in range(4)
            ),
        )
        for doc_id in range(60)
    ]
    seen, expected = [], []
    for doc_id, text in rows:
        retained_lines = []
        for line in text.split("\n"):
            if not line or not any(
                is_near_duplicate(line, seen_line) for seen_line in seen
            ):
                retained_lines.append(line)
            seen.append(line)
        expected.append((doc_id, "\n".join(retained_lines), 4 - len(retained_lines)))
    result = dedup_lines(documents(spark, rows).repartition(3), crowd=crowd)
    assert collect_rows(result, "doc_id", "text", "n_removed") == expected


def test_removes_short_duplicates_but_keeps_blank_lines_and_brackets(spark):
    layout = "\n \t\n});\n* * *\n\u2026"
    footers = "Top.\n7\n\u9801\n\U0001f600\n------------"
    rows = [(1, f"{layout}\n{footers}\n Top.\r"), (2, f"Hello\n{layout}\n{footers}\n")]
    expected = [(1, f"{layout}\n{footers}", 1), (2, f"Hello\n{layout}\n", 5)]
    assert (
        collect_rows(dedup_lines(documents(spark, rows)), "doc_id", "text", "n_removed")
        == expected
    )


def test_removes_mid_length_near_duplicates_but_keeps_similar_short_lines(spark):
    original = "All rights reserved.\nBack to top\nOpen the door\nYes."
    unrelated = "Open the book\nYet."
    rows = [
        (1, original),
        (2, f"All rights reserved!\nall rights reserved?\nBack to top.\n{unrelated}"),
    ]
    assert collect_rows(dedup_lines(documents(spark, rows)), "doc_id", "text") == [
        (1, original),
        (2, unrelated),
    ]


@pytest.mark.parametrize(
    ("max_edits", "crowd"), [(0, 4096), (2, 1), (2, 4096), (4, 4096)]
)
def test_finds_all_matches_at_edit_threshold_boundaries(spark, max_edits, crowd):
    rng = random.Random(2)
    lines = [
        "".join(rng.choices("abcdefghé", k=length))
        for length in range(8, 43)
        for _ in range(30)
    ]
    pairs = [
        rng.sample(
            [line, apply_random_edits(rng, line, rng.randint(1, len(line) // 10 + 1))],
            2,
        )
        for line in lines
    ]
    result = dedup_lines(
        documents(spark, enumerate(map("\n".join, pairs))), max_edits, crowd=crowd
    )
    expected = [
        (doc_id, int(is_near_duplicate(*pair, max_edits)))
        for doc_id, pair in enumerate(pairs)
    ]
    assert collect_rows(result, "doc_id", "n_removed") == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    notice = "All rights are reserved by the authors."
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{notice}\n\nYes.\n{notice}"),
        (2, f"  {notice}\r\nYes.\n"),
        (3, notice.replace(".", "!")),
    ]
    result = dedup_lines(
        documents(spark, rows, "n_lines", "row_hash", "line", "_row_hash_0")
    )
    expected = [*EDGE_CASE_ROWS, (1, f"{notice}\n\nYes."), (2, ""), (3, "")]
    assert Counter(collect_rows(result, "doc_id", "text")) == Counter(expected)
    counts = collect_rows(
        result.filter("doc_id IN (1, 901)"), "n_lines", "n_removed", "line"
    )
    assert counts == [(0, 0, "other"), (4, 1, "other")]
    assert "Python" not in executed_plan(result)


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
