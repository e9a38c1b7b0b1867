"""Tests for reading and writing CSV and JSON files. All edge-case and malformed inputs are synthetic."""

import json
import os
import random
from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_rows
from tillhouse.errors import MissingInputError, SchemaError
from tillhouse.operators.frames import empty_as_null, literal_rows
from tillhouse.sources.formats import (
    CSV,
    JSON_LINES,
    find_latest_file,
    read_csv_by_name,
)
from tillhouse.sources.schemas import conform_to_schema, parse_schema


@pytest.fixture
def awkward_rows(spark):
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "0",
        "é",
        "\u2028",
        "\U0001f3bf",
        "null",
    ]
    strings = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(500)),
    ]
    typed_values = (
        "2025-03-09T02:30:00.123456Z",
        date(2025, 3, 9),
        Decimal("0.000000001"),
        True,
    )
    rows = [
        (text, *rng.choice([typed_values, (None,) * 4]), rng.choice(strings))
        for text in strings
    ]
    return literal_rows(
        spark,
        "a string, at timestamp, day date, amount decimal(38,9), flag boolean, z string",
        rows,
    )


@pytest.mark.parametrize(
    "file_format", [CSV, JSON_LINES], ids=lambda file_format: file_format.name
)
def test_round_trip_preserves_values(spark, tmp_path, awkward_rows, file_format):
    file_format.write(awkward_rows, str(tmp_path / "out"))
    assert collect_rows(
        file_format.read(spark, str(tmp_path / "out"), awkward_rows.schema)
    ) == collect_rows(awkward_rows)


def test_external_csv_preserves_values_except_empty_strings(
    spark, tmp_path, awkward_rows
):
    CSV.write(awkward_rows, str(tmp_path / "out"))
    df = read_csv_by_name(spark, str(tmp_path / "out"), awkward_rows.schema)
    assert collect_rows(df) == collect_rows(empty_as_null(awkward_rows))


def test_json_lines_writes_explicit_nulls(spark, tmp_path):
    JSON_LINES.write(
        literal_rows(spark, "id int, name string", [(1, None)]), str(tmp_path / "out")
    )
    (output_file,) = tmp_path.glob("out/*.json")
    assert json.loads(output_file.read_text()) == {"id": 1, "name": None}


def test_json_lines_ignores_unknown_fields_but_fails_on_malformed_record(
    spark, tmp_path
):
    (tmp_path / "a.json").write_text('{"id": 1, "extra": true}\n')
    assert collect_rows(
        JSON_LINES.read(spark, str(tmp_path), parse_schema("id int"))
    ) == [(1,)]
    (tmp_path / "b.json").write_text('{"id": 2\n')
    with pytest.raises(Exception, match="b.json"):
        JSON_LINES.read(spark, str(tmp_path), parse_schema("id int")).collect()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_preserves_embedded_newlines_with_lf_or_crlf_endings(
    spark, tmp_path, ending
):
    lines = ["first,last", '"x\r\ny","x\ry\nz"', "plain, padded ", "empty,", "", ""]
    (tmp_path / "in.csv").write_bytes(ending.join(lines).encode())
    df = read_csv_by_name(
        spark, str(tmp_path / "in.csv"), parse_schema("first string, last string")
    )
    assert collect_rows(df) == [
        ("empty", None),
        ("plain", " padded "),
        ("x\r\ny", "x\ry\nz"),
    ]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        b'\xef\xbb\xbfZIP,extra,id\r\n01050,x,1\r\n" a,""b"" ",y,2\r\n'
    )
    df = read_csv_by_name(
        spark, str(tmp_path / "in.csv"), parse_schema("id int, zip string")
    )
    assert collect_rows(df) == [(1, "01050"), (2, ' a,"b" ')]


@pytest.mark.parametrize(
    ("content", "error"),
    [
        (None, MissingInputError),
        ("", MissingInputError),
        ("id,zip\n", MissingInputError),
        ("id\n1\n", SchemaError),
    ],
)
def test_missing_or_invalid_csv_files_are_rejected(spark, tmp_path, content, error):
    if content is not None:
        (tmp_path / "in.csv").write_text(content)
    with pytest.raises(error):
        read_csv_by_name(
            spark, str(tmp_path / "in.csv"), parse_schema("id int, zip string")
        )


def test_finds_latest_matching_file(spark, tmp_path):
    for name, mtime in {"a new.csv": 200, "b.csv": 100, "c.txt": 300}.items():
        (tmp_path / name).write_text(f"modified\n{mtime}\n")
        os.utime(tmp_path / name, (mtime, mtime))
    latest_path = find_latest_file(spark, str(tmp_path), "*.csv")
    assert collect_rows(
        read_csv_by_name(spark, latest_path, parse_schema("modified int"))
    ) == [(200,)]
    with pytest.raises(MissingInputError):
        find_latest_file(spark, str(tmp_path), "*.json")


def test_conform_to_schema_reorders_casts_and_fills_columns(spark):
    df = spark.sql("SELECT 'x' AS extra, double('NaN') AS weight, 1 AS id")
    conformed_df = conform_to_schema(
        df, parse_schema("id bigint, name string, weight double")
    )
    assert conformed_df.dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("weight", "double"),
    ]
    assert collect_rows(conformed_df) == [(1, None, None)]
