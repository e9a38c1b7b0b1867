"""Flatten JSON with an unknown schema into one row per leaf."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    map_entries,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from tillhouse.functions.documents import parse_json_strict, string_struct_schema
from tillhouse.operators.frames import union_all
from tillhouse.session import checkpoint, scoped_settings

_LEVELS_PER_PASS = 3


def flatten_json(df: DataFrame, key: str, json_col: str) -> DataFrame:
    """Flatten each well-formed JSON object in ``json_col`` into one row per leaf, at any depth.

    Returns ``key``, the ``path`` (e.g. ``size.width`` or ``tags[1]``), the ``value_type`` and either a ``text_value``
    or a ``number_value``. If an object has duplicate keys, the last value is kept. Each pass flattens a few levels,
    and only values that are still nested go on to the next pass.
    """
    is_object = parse_json_strict(json_col, string_struct_schema(["_"])).isNotNull()
    leaf_dfs = []
    with scoped_settings(
        df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        nodes_df = df.select(
            key,
            lit(None).cast("string").alias("path"),
            try_parse_json(when(is_object, col(json_col)).otherwise("{}")).alias(
                "value"
            ),
        )
        while True:
            for _ in range(_LEVELS_PER_PASS):
                nodes_df = _flatten_one_level(nodes_df, key)
            nodes_df = checkpoint(
                nodes_df.withColumn("kind", schema_of_variant("value"))
            )
            is_container = col("kind").rlike("^(OBJECT|ARRAY)")
            leaf_dfs.append(nodes_df.filter(~is_container))
            nodes_df = nodes_df.filter(is_container)
            if nodes_df.isEmpty():
                return _with_value_types(union_all(leaf_dfs), key)


def _flatten_one_level(nodes_df: DataFrame, key: str) -> DataFrame:
    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    fields = map_entries(try_variant_get("value", "$", "map<string, variant>"))
    elements = try_variant_get("value", "$", "array<variant>")
    children = coalesce(
        transform(
            fields,
            lambda field: make_node(
                concat_ws(".", "path", field["key"]), field["value"]
            ),
        ),
        transform(
            elements,
            lambda element, i: make_node(
                concat("path", lit("["), i, lit("]")), element
            ),
        ),
        array(struct("path", "value")),
    )
    return nodes_df.select(key, inline(children))


def _with_value_types(leaves_df: DataFrame, key: str) -> DataFrame:
    return leaves_df.selectExpr(
        key,
        "path",
        """CASE kind WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END
            AS value_type""",
        "if(kind IN ('STRING', 'BOOLEAN'), try_cast(value AS string), NULL) AS text_value",
        "if(kind IN ('STRING', 'BOOLEAN'), NULL, try_cast(value AS double)) AS number_value",
    )
