"""Data contracts for raw tables: schema, keys, physical layout and freshness."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql.types import StructType

from tillhouse.sources.schemas import parse_schema
from tillhouse.sources.table import Layout, CommitMetadata

# Lineage columns included in every raw table.
LOAD_COLUMNS = "load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string"

_TOP_LEVEL_COMMA = re.compile(r", (?![^<]*>)")


@dataclass(frozen=True)
class TableContract:
    """Contract for a raw table. The schema is enforced on every write; keys are recorded and tested, but not enforced.

    ``references`` maps a foreign key to ``"parent_table.parent_column"``. ``required`` and ``unique`` list the columns
    tested in addition to the key and lineage columns. A dotted name refers to a field in an array of structs.
    """

    name: str
    columns: str
    key: str | None = None
    partition_by: str | None = "ingested_at"
    cluster_by: tuple[str, ...] = ()
    references: Mapping[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    warn_after_hours: int | None = None

    @property
    def schema(self) -> StructType:
        """The declared columns, followed by any lineage columns not already declared."""
        declared_schema = parse_schema(self.columns)
        lineage_fields = [
            column
            for column in parse_schema(LOAD_COLUMNS)
            if column.name not in declared_schema.names
        ]
        return StructType([*declared_schema, *lineage_fields])

    @property
    def declared_types(self) -> dict[str, str]:
        """A mapping of declared column names to their DDL type strings."""
        return dict(
            column.split(" ", 1)
            for column in _TOP_LEVEL_COMMA.split(" ".join(self.columns.split()))
        )

    def without(self, column: str) -> Self:
        """Return a copy of the contract without ``column``, representing the schema before it was added."""
        columns = ", ".join(
            f"{name} {data_type}"
            for name, data_type in self.declared_types.items()
            if name != column
        )
        return replace(
            self,
            columns=columns,
            required=tuple(name for name in self.required if name != column),
        )

    @property
    def layout(self) -> Layout:
        """The table's physical layout: partitioning and clustering."""
        return Layout(self.partition_by, cluster_by=self.cluster_by)

    @property
    def key_notes(self) -> CommitMetadata:
        """The primary and foreign keys, as recorded in the table's commit metadata."""
        return {"primary_key": self.key, "foreign_keys": dict(self.references)}
