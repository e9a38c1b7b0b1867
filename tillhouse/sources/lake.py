"""Data lake layout for all stored tables, with one directory per layer."""

import logging
from datetime import date
from enum import StrEnum
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import new_scratch_path
from tillhouse.sources import files
from tillhouse.sources.contracts import TableContract
from tillhouse.sources.table import Layout, Table

logger = logging.getLogger(__name__)


class Layer(StrEnum):
    """The five warehouse layers, plus areas for lookup tables, quarantined rows and load reports."""

    RAW = "l0_raw"
    STAGING = "l1_staging"
    HARMONIZED = "l2_harmonized"
    SEMANTIC = "l3_semantic"
    ANALYTICS = "l4_analytics"
    LOOKUPS = "lookups"
    QUARANTINE = "quarantine"
    REPORTS = "reports"


class Lake:
    """A data lake stored under ``root``. Defaults to a new, empty lake in the session's shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "lake")
        if not root:
            logger.info(
                "No lake was named, so tables, reports and quarantines go to %s",
                self.root,
            )

    def table(self, layer: Layer, name: str, layout: Layout | None = None) -> Table:
        """Return a handle to a table, which need not exist yet."""
        return Table(self.spark, f"{self.root}/{layer}/{name}", layout)

    def raw_table(self, contract: TableContract) -> Table:
        """Return the raw table for ``contract``, creating an empty one if it does not exist."""
        return self.table(Layer.RAW, contract.name, contract.layout).create(
            contract.schema, contract.key_notes
        )

    def store(
        self, layer: Layer, name: str, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(layer, name, layout)
        table.replace_all(df)
        return table.read_all()

    def new_folder(self, prefix: str) -> str:
        """Return a unique path for non-table files, such as a batch of landed files or a trained model."""
        return f"{self.root}/{prefix}/{uuid4().hex}"

    def stream_progress(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/streams/{stream_name}"

    def register_views(
        self, raw_date_range: tuple[date, date] | None = None
    ) -> list[str]:
        """Register the tables as temporary views named ``<layer>_<table>`` and return the view names.

        To avoid accidental full scans, raw tables are only registered for an explicit, inclusive ``raw_date_range``.
        """
        view_names = []
        for layer in Layer:
            for name in files.list_names(self.spark, f"{self.root}/{layer}"):
                table = self.table(layer, name)
                if table.exists() and (raw_date_range or layer is not Layer.RAW):
                    view_names.append(f"{layer}_{name}")
                    df = (
                        table.read(*raw_date_range)
                        if layer is Layer.RAW
                        else table.read_all(with_folder_column=True)
                    )
                    df.createOrReplaceTempView(view_names[-1])
        return view_names
