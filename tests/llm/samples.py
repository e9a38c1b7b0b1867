"""Synthetic documents and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu wä".split()


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate one line of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(n_words)
        )
        + "."
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t\r\n"),
    (904, "x"),
    (None, generate_text(905)),
    (906, generate_text(906)),
    (906, generate_text(906)),
    (906, generate_text(907)),
    (908, "\n".join(generate_text(seed, 40) for seed in range(10_000, 13_000))),
    (909, "naïve 日本語 \U0001f600  é  ▁ <s> <|endoftext|> \x00"),
]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    *extra_columns: str,
) -> DataFrame:
    """Build a DataFrame from (id, text) rows, with extra columns to test for column name collisions."""
    ids, texts = list(zip(*rows)) or ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit("other") for name in (*extra_columns, "odd.name")}
    )


def run_sql(query: str, data_dir: str, table: str) -> list[tuple]:
    """Run a DuckDB query against one table in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(connection.sql(query).fetchall())
