from tests.support import collect_rows
from tillhouse.operators.frames import literal_rows
from tillhouse.operators.joins import lookup_join


def test_null_safe_matching_is_opt_in_and_duplicate_keys_fan_out(spark):
    df = literal_rows(spark, "key string", [("a",), ("b",), (None,)])
    lookup_df = literal_rows(
        spark, "id string, value int", [("a", 1), ("a", 2), (None, 3)]
    )
    assert collect_rows(lookup_join(df, lookup_df, {"key": "id"})) == [
        (None, None),
        ("a", 1),
        ("a", 2),
        ("b", None),
    ]
    assert collect_rows(
        lookup_join(df, lookup_df, {"key": "id"}, "inner", nulls_match=True)
    ) == [(None, 3), ("a", 1), ("a", 2)]


def test_join_keys_respect_type_coercion_and_collation(spark):
    df = spark.range(1).selectExpr(
        "int(id) AS `order no`", "chr(id + 65) COLLATE UTF8_LCASE AS code"
    )
    lookup_df = spark.range(1).selectExpr(
        "id AS `order no`", "chr(id + 97) COLLATE UTF8_LCASE AS code", "7 AS value"
    )
    assert collect_rows(lookup_join(df, lookup_df, ["order no", "code"]), "value") == [
        (7,)
    ]
