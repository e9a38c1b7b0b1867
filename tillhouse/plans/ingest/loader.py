"""Shared ingestion steps: add lineage columns, write landing files, load them and validate the result."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date, datetime
from operator import call
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, lpad, sha2

from tillhouse.errors import CheckFailedError
from tillhouse.functions.dates import utc_literal, utc_day, utc_format, utc_hour
from tillhouse.functions.keys import rows_checksum, stable_uuid
from tillhouse.operators.frames import require_min_rows, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merge import append_new
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources import files
from tillhouse.sources.contracts import TableContract
from tillhouse.sources.folders import stash
from tillhouse.sources.formats import TextFormat
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.schemas import conform_to_schema, require_same_types
from tillhouse.sources.table import Layout, Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawLoad:
    """Load configuration for a raw table. ``path`` is a per-run template with UTC datetime patterns in braces."""

    contract: TableContract
    file_format: TextFormat
    path: str

    @property
    def folder(self) -> str:
        """The dataset's path relative to a landing directory."""
        return self.path.partition("/dt=")[0]

    @property
    def hourly(self) -> bool:
        """Whether landing files are partitioned by hour as well as by day."""
        return "/hr=" in self.path

    def under(self, contract: TableContract) -> Self:
        """Return a copy that targets a different table contract."""
        return replace(self, contract=contract)

    def compressed(self, codec: str) -> Self:
        """Return a copy that writes landing files with the given Spark codec, such as ``gzip`` or ``none``."""
        options = {**self.file_format.write_options, "compression": codec}
        return replace(
            self, file_format=replace(self.file_format, write_options=options)
        )

    def source_file(self, run: Column) -> Column:
        """Return a run's logical file path. The actual data is in part files in that path's parent directory."""
        datetime_pattern = "'" + self.path.replace("{", "'").replace("}", "'") + "'"
        return utc_format(run, datetime_pattern)


class PreparedBatch(NamedTuple):
    """Transformed rows ready for lineage columns, plus a report of rejected input keyed by ``by``."""

    rows: DataFrame
    refused: DataFrame
    by: tuple[str, ...] = ("interval_start",)


class LandedBatch(NamedTuple):
    """Rows read back from the landing files, plus their partition dates."""

    rows: DataFrame
    days: set[date]


def with_lineage_columns(
    rows: DataFrame, load: RawLoad, load_at: datetime
) -> DataFrame:
    """Add the lineage columns and conform the rows to the table schema.

    ``rows`` must have ``ingested_at``, which identifies the run, and a ``row_key`` that is unique within the run. Row
    IDs are derived from both, so they are stable across task retries. An existing non-null ``source_ts`` is preserved.
    """
    source_ts = (
        coalesce("source_ts", utc_literal(load_at))
        if "source_ts" in rows.columns
        else utc_literal(load_at)
    )
    with_lineage = (
        rows.withColumns({"load_at": utc_literal(load_at), "source_ts": source_ts})
        .withColumn("source_file", load.source_file(col("ingested_at")))
        .withColumn("load_id", sha2("source_file", 256))
        .withColumn("ingestion_uuid", stable_uuid("load_id", "row_key"))
    )
    return conform_to_schema(with_lineage, load.contract.schema)


def write_to_landing(rows: DataFrame, load: RawLoad, lake: Lake) -> LandedBatch:
    """Write rows with lineage columns to the ``dt=``/``hr=`` partitions of a new landing directory.

    Each attempt uses its own directory, so partial files from an interrupted attempt are never loaded.
    """
    landing_dir = f"{lake.new_folder('landing')}/{load.folder}"
    partitions = {"dt": utc_day("ingested_at")}
    if load.hourly:
        partitions["hr"] = lpad(utc_hour("ingested_at"), 2, "0")
    load.file_format.write(rows.withColumns(partitions), landing_dir, list(partitions))
    days = {
        date.fromisoformat(name.removeprefix("dt="))
        for name in files.list_names(lake.spark, landing_dir)
    }
    return LandedBatch(
        load.file_format.read(lake.spark, landing_dir, load.contract.schema), days
    )


def require_rows_on(days: Collection[date], table: Table, rows: DataFrame) -> None:
    """Raise ``CheckFailedError`` unless ``rows``, read from ``table``, cover every date in ``days``."""
    missing_days = sorted(set(days) - table.partitions_of(rows))
    if missing_days:
        raise CheckFailedError(
            f"{table.path} has no rows for {', '.join(map(str, missing_days))}"
        )


def reject_invalid_runs(
    rows: DataFrame, is_invalid: Column, reason: str
) -> PreparedBatch:
    """Reject every run that contains an invalid row, and report the invalid row count per run."""
    invalid_by_run = rows.filter(is_invalid).groupBy(
        col("ingested_at").alias("interval_start")
    )
    # Materialize the report so Spark knows it is small up front and does not start shuffling the rows for the join.
    report = stash(
        invalid_by_run.agg(lit(reason).alias("reason"), count("*").alias("faulty_rows"))
    )
    accepted = lookup_join(
        rows,
        report.select("interval_start"),
        {"ingested_at": "interval_start"},
        "left_anti",
    )
    return PreparedBatch(accepted, report)


def load_runs(
    source: DataFrame,
    prepare: Callable[[DataFrame], PreparedBatch],
    load: RawLoad,
    lake: Lake,
    run: datetime | None,
    load_at: datetime,
) -> Table:
    """Load one run of ``source`` into the raw table, or all runs if ``run`` is None.

    A run log table stores a checksum of each run's input. Unchanged runs are skipped and changed runs are replaced in a
    single commit, so reruns, restarts and late-arriving files all give the same result as a clean load. The contract
    may add columns between runs, but must not change the type of existing ones. Rejected input is recorded in the
    quarantine table of the same name.
    """
    name = load.contract.name
    table = lake.raw_table(load.contract)
    require_same_types(
        table.read_partitions([]).schema,
        load.contract.schema,
        f"The contract of {name}",
    )
    if run:
        source = source.filter(col("interval_start") == utc_literal(run))
    require_min_rows(source, f"The input of {name}")
    runs = source.groupBy("interval_start").agg(
        rows_checksum(*source.columns).alias("input_digest")
    )
    run_log = lake.table(
        Layer.REPORTS, f"{name}_runs", Layout("interval_start", monthly=True)
    )
    logged_runs = runs.limit(0)
    if run_log.exists():
        runs = checkpoint(runs)
        logged_runs = run_log.read_partitions(run_log.partitions_of(runs))
        runs = runs.exceptAll(logged_runs)
        if runs.isEmpty():
            return table
        source = lookup_join(source, runs, ["interval_start"], "left_semi")

    prepared = prepare(source)
    steps = (
        lambda: write_to_landing(
            with_lineage_columns(prepared.rows, load, load_at), load, lake
        ),
        lambda: checkpoint(runs),
        lambda: _quarantine_rejected(prepared, lake.table(Layer.QUARANTINE, name)),
    )
    landed, runs, _ = run_concurrently(lake.spark, call, steps)
    _replace_runs(table, runs, landed)
    # Write the checksums last. If the job stops before this, the runs still count as changed and are reloaded.
    run_log.replace_partitions(
        logged_runs.join(runs, "interval_start", "left_anti").unionByName(runs)
    )
    return table


def _quarantine_rejected(prepared: PreparedBatch, quarantine: Table) -> None:
    if rejected_count := append_new(quarantine, prepared.refused, prepared.by).count():
        logger.warning("%d refused, see %s", rejected_count, quarantine.path)


def _replace_runs(table: Table, runs: DataFrame, landed: LandedBatch) -> None:
    """Replace any existing rows for ``runs`` with the landed rows, rewriting only partitions that hold stale rows."""
    runs = runs.select(col("interval_start").alias("ingested_at"))
    rows = landed.rows
    stale_days = set()
    if table.partitions():
        existing = table.read_partitions(table.partitions_of(runs))
        stale_days = table.partitions_of(
            lookup_join(existing, runs, ["ingested_at"], "left_semi")
        )
        rows = union_all(
            [
                rows,
                lookup_join(
                    table.read_partitions(stale_days),
                    runs,
                    ["ingested_at"],
                    "left_anti",
                ),
            ]
        )
    if landed.days or stale_days:
        require_rows_on(
            landed.days,
            table,
            table.append(rows, add_columns=True, instead_of=stale_days),
        )
