import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_rows, collect_values
from tillhouse.llm.bag_minhash import Bags, signatures
from tillhouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tillhouse.llm.prefix_filter import rare_shingle_keys
from tillhouse.llm.texts import Texts


def bag(text: str, width: int = 5) -> Counter:
    words = text.split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


@pytest.mark.parametrize(
    "texts",
    [
        ("a " * 1000 + "b", "a " * 700 + "b"),
        ("a a a b c", "a b b c d"),
        (generate_text(1, 300), generate_text(1, 200)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(texts):
    left, right = signatures(Bags.of(Texts.of(pa.array(texts)), 1), 20_000)
    assert (left == right).mean() == pytest.approx(
        jaccard(bag(texts[0], 1), bag(texts[1], 1)), abs=0.015
    )


def test_signature_is_independent_of_other_texts_in_batch():
    single, batch = (
        Bags.of(Texts.of(pa.array(texts)), 5)
        for texts in (
            [generate_text(1)],
            ["", generate_text(1), "a b", generate_text(2)],
        )
    )
    assert (signatures(single, 64)[0] == signatures(batch, 64)[1]).all()


def length_filtered_pairs(spark, texts: list[str], width: int) -> set[tuple[int, int]]:
    rows = [(node, bag(text, width).total(), text) for node, text in enumerate(texts)]
    keys_df = rare_shingle_keys(
        spark.createDataFrame(rows, "node long, shingles long, text string"), 0.8, width
    )
    rows_by_key = defaultdict(list)
    for row in sorted(keys_df.collect()):
        rows_by_key[row.key].append(row)
    pairs = (
        pair for bucket in rows_by_key.values() for pair in combinations(bucket, 2)
    )
    return {
        (a.node, b.node)
        for a, b in pairs
        if a.shingles <= b.reach and b.shingles <= a.reach
    }


def test_prefix_filter_finds_all_pairs_at_or_above_threshold(spark):
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices("abcdef", range(1, 7), k=rng.randint(1, 15)))
        for _ in range(300)
    ]
    bags = [bag(text, 1) for text in texts]
    scores = {
        (i, j): jaccard(bags[i], bags[j]) for i, j in combinations(range(len(bags)), 2)
    }
    assert 0.8 in scores.values()
    assert {
        pair for pair, score in scores.items() if score >= 0.8
    } <= length_filtered_pairs(spark, texts, 1)


def test_prefix_filter_separates_templated_pages(spark):
    pages = [
        f"{generate_text(0, 200)} {generate_text(seed, 30 + seed % 40)}"
        for seed in range(1, 200)
    ]
    assert length_filtered_pairs(spark, [*pages, f"{pages[7]} postscript"], 5) == {
        (7, len(pages))
    }


@pytest.mark.parametrize(
    ("block_shingles", "crowd_blocks"),
    [(1500, 1), (1500, 8), (1500, 1000), (400_000, 8)],
)
def test_clusters_match_brute_force_regardless_of_block_config(
    spark, block_shingles, crowd_blocks
):
    rng = random.Random(2)
    texts = [generate_text(seed, 100) for seed in range(6)] + [
        "ho " * 100,
        "ho " * 85,
        "ho " * 50,
    ]
    for _ in range(160):
        words = rng.choice(texts[:2] + texts[-8:]).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"w{rng.random()}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    bags, labels = list(map(bag, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if jaccard(bags[i], bags[j]) >= 0.8:
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    config = SimilarityConfig(block_shingles=block_shingles, crowd_blocks=crowd_blocks)
    result = near_duplicate_classes(documents(spark, enumerate(texts)), config)
    assert collect_rows(result) == [
        (idx, label, labels.count(label), idx == label)
        for idx, label in enumerate(labels)
    ]


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (910, generate_text(905)), (911, "x"), (912, "y")]
    deduped_df = drop_near_duplicates(
        documents(spark, rows, "node", "kept", "row_hash")
    )
    assert collect_values(deduped_df, "doc_id") == [
        901,
        904,
        906,
        906,
        908,
        909,
        910,
        912,
    ]
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "node",
        "kept",
        "row_hash",
        "odd.name",
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
