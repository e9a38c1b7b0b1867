"""Equi-joins from a large, possibly skewed table to a lookup table."""

from collections.abc import Iterable, Mapping, Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    nulls_match: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, adding the lookup's non-key columns. Duplicate lookup keys cause fan-out.

    ``on`` lists the join keys, or maps key columns of ``df`` to those of ``lookup_df``. ``where`` is an additional
    join condition.

    No broadcast is forced: Spark broadcasts the lookup if it is small enough, and otherwise shuffles both sides and
    splits skewed partitions. However, it skips skew handling if the join shares its partitioning with an aggregation
    or another join on the same key. Each lookup therefore also joins on a separately seeded hash of the key, which
    gives it a distinct partitioning without changing the result.
    """
    key_map = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    key_aliases = {
        left_key: f"_lookup_{right_key}" for left_key, right_key in key_map.items()
    }
    lookup_df = lookup_df.withColumnsRenamed(
        {key_map[left_key]: alias for left_key, alias in key_aliases.items()}
    )
    eq_operator = "<=>" if nulls_match else "="
    key_conditions = [
        f"`{left_key}` {eq_operator} `{alias}`"
        for left_key, alias in key_aliases.items()
    ]
    condition = expr(
        " AND ".join(
            [_hash_match_condition(df, lookup_df, key_aliases), *key_conditions]
        )
    )
    return df.join(
        lookup_df, condition if where is None else condition & where, how
    ).drop(*key_aliases.values())


def _hash_match_condition(
    df: DataFrame, lookup_df: DataFrame, aliases: Mapping[str, str]
) -> str:
    """Build a SQL condition that compares seeded hashes of the join keys.

    Keys with mismatched types or a collation are excluded, because their equal values may hash differently.
    """
    dtypes = dict(df.dtypes + lookup_df.dtypes)
    seed = crc32(" ".join(dtypes).encode())
    hash_keys = [
        key
        for key in aliases
        if dtypes.get(key) == dtypes[aliases[key]] and "collate" not in dtypes[key]
    ]

    def build_hash_expr(keys: Iterable[str]) -> str:
        arguments = [str(seed), *(f"`{key}`" for key in keys)]
        return f"xxhash64({', '.join(arguments)})"

    return f"{build_hash_expr(hash_keys)} = {build_hash_expr(aliases[key] for key in hash_keys)}"
