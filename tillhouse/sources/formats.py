"""Lossless CSV and JSON Lines interchange formats, and readers for external files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    lower,
    max_by,
    nullif,
    raise_error,
    regexp_replace,
    struct,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillhouse.errors import MissingInputError, SchemaError
from tillhouse.operators.joins import lookup_join
from tillhouse.session import checkpoint
from tillhouse.sources import files
from tillhouse.sources.folders import read_folders, write_folder
from tillhouse.sources.schemas import require_columns

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The reader only preserves line breaks inside values when ``lineSep`` is explicitly set to LF.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    **_TIMESTAMP_OPTIONS,
    "multiLine": "true",
    "lineSep": "\n",
    "mode": "FAILFAST",
}

# External CSV files may use CRLF line endings. They are read as strings and passed to ``parse_csv_rows``.
# Empty strings become null, quoted or not, and lines containing only a carriage return are skipped as blank.
EXTERNAL_CSV_OPTIONS = {**_CSV_READ_OPTIONS, "header": "false", "comment": "\r"}


@dataclass(frozen=True)
class TextFormat:
    """A file format with the read and write options needed for a lossless round trip."""

    name: str
    write_options: Mapping[str, str]
    read_options: Mapping[str, str]

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to a new directory, casting decimals to strings so JSON readers do not parse them as floats."""
        decimal_columns = [
            field.name for field in df.schema if isinstance(field.dataType, DecimalType)
        ]
        df = df.withColumns(
            {name: col(name).cast("string") for name in decimal_columns}
        )
        write_folder(df, path, self.name, self.write_options, partition_by)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read ``path`` using ``schema``. Any malformed record fails the job."""
        return read_folders(
            spark,
            [path],
            self.name,
            schema,
            {**self.read_options, "recursiveFileLookup": "true"},
        )


JSON_LINES = TextFormat(
    "json",
    write_options={**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    read_options={**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
)

# Nulls are written as empty fields and empty strings as "". To distinguish them, ``nullValue`` must match neither.
CSV = TextFormat(
    "csv",
    write_options={**_CSV_DIALECT, **_TIMESTAMP_OPTIONS, "lineSep": "\n"},
    read_options={
        **_CSV_READ_OPTIONS,
        "enforceSchema": "false",
        "nullValue": "\uffffnull\uffff",
    },
)


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, or a directory of files sharing a header, matching columns to ``schema`` by name.

    Header order, header case and extra columns are ignored. Fails on a missing file or column, an input with no rows,
    or a value that cannot be cast to its declared type.
    """
    if not files.exists(spark, path) or files.size_in_bytes(spark, path) == 0:
        raise MissingInputError(f"{path} is missing or empty")
    header = [
        name.removesuffix("\r")
        for name in spark.read.options(**_CSV_READ_OPTIONS).csv(path).columns
    ]
    fields_by_name = {field.name.lower(): field for field in schema}
    file_schema = StructType(
        [
            fields_by_name.get(name.lower(), StructField(name, StringType()))
            for name in header
        ]
    )
    require_columns(file_schema.names, schema.names, path)
    raw_df = read_folders(
        spark, [path], "csv", to_string_schema(file_schema), EXTERNAL_CSV_OPTIONS
    )
    raw_df = raw_df.withColumn("landed_file", col("_metadata.file_path"))
    parsed_df = parse_csv_rows(raw_df, file_schema).select(*schema.names)
    if not parsed_df.take(1):
        raise MissingInputError(f"{path} has no rows")
    return parsed_df


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names, all typed as strings."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def parse_csv_rows(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Drop header rows from external CSV data and cast the rest to ``schema``. Requires a ``landed_file`` column.

    Every file must have a header matching ``schema``. The header is also used to detect CRLF line endings, in which
    case one trailing carriage return is stripped from the last column of each row in that file.
    """
    *leading_cols, last_col = (col(f"`{name}`") for name in schema.names)
    last_stripped = nullif(regexp_replace(last_col, r"\r\z", ""), lit(""))
    is_header = array(*map(lower, [*leading_cols, last_stripped])) == lit(
        [name.lower() for name in schema.names]
    )
    has_crlf = bool_or(when(is_header, last_col.endswith("\r")))
    line_endings_df = checkpoint(
        raw_df.groupBy("landed_file").agg(has_crlf.alias("_has_crlf"))
    )
    if file_without_header := line_endings_df.filter("_has_crlf IS NULL").first():
        raise SchemaError(
            f"{file_without_header.landed_file} does not have the header {','.join(schema.names)}"
        )

    df = lookup_join(raw_df.filter(~is_header), line_endings_df, ["landed_file"])
    df = df.withColumn(
        schema.names[-1], when(col("_has_crlf"), last_stripped).otherwise(last_col)
    ).drop("_has_crlf")
    return df.withColumns({field.name: _strict_cast(field) for field in schema})


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the name and modification time of each row's source file."""
    return df.select(
        "*",
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_modification_time").alias("file_modified_at"),
    )


def find_latest_file(spark: SparkSession, folder: str, pattern: str = "*") -> str:
    """Return the path of the most recently modified matching file in ``folder``, without opening any files."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    latest_path = files_df.agg(
        max_by("path", struct("modificationTime", "path"))
    ).first()[0]
    if latest_path is None:
        raise MissingInputError(f"{folder} has no file that matches {pattern}")
    return latest_path


def _strict_cast(field: StructField) -> Column:
    """Cast a string column to its declared type, failing on invalid values regardless of ANSI mode."""
    raw_col = col(f"`{field.name}`")
    is_timestamp = isinstance(field.dataType, TimestampType)
    typed_col = (
        try_to_timestamp(raw_col, lit(_TIMESTAMP_OPTIONS["timestampFormat"]))
        if is_timestamp
        else raw_col.try_cast(field.dataType)
    )
    error_message = concat(raw_col, lit(f" is no {field.dataType.simpleString()}"))
    return coalesce(typed_col, when(raw_col.isNotNull(), raise_error(error_message)))
