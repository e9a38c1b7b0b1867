"""Check that the sieve operators match a plain join or window, even when their filter is saturated."""

import pytest

from tests.support import collect_rows
from tillhouse.operators import sieve
from tillhouse.operators.dedup import last_per_key
from tillhouse.operators.sieve import KeySet, stashed_last_per_key


@pytest.fixture(params=["roomy", "crowded"])
def rows(spark, request, monkeypatch):
    if request.param == "crowded":
        monkeypatch.setattr(sieve, "_BLOCKS", 1)
    return spark.range(5000).selectExpr(
        "nullif(id % 2, 0) AS shop", "nullif(string(id % 3500), '7') AS item", "id"
    )


def test_key_set_matches_semi_and_anti_joins(rows):
    for keys_df in (
        rows.filter("id % 5 = 2").select("shop", "item"),
        rows.select("item").limit(0),
    ):
        key_set = KeySet(keys_df)
        assert collect_rows(key_set.matching(rows)) == collect_rows(
            rows.join(keys_df, keys_df.columns, "left_semi"), *rows.columns
        )
        assert collect_rows(key_set.others(rows)) == collect_rows(
            rows.join(keys_df, keys_df.columns, "left_anti"), *rows.columns
        )


def test_deduplication_keeps_last_row_for_unique_duplicate_and_null_keys(rows):
    args = (rows.union(rows.filter("id % 100 = 0")), ["shop", "item"], ["id"])
    assert collect_rows(stashed_last_per_key(*args)) == collect_rows(
        last_per_key(*args)
    )
