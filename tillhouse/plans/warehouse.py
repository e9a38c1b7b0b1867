"""Build and test the staging, harmonized, semantic and analytics layers in dependency order."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial, reduce
from hashlib import sha256
from itertools import groupby
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tillhouse.operators.checks import validate_key
from tillhouse.operators.dedup import LastPerKey, last_per_key
from tillhouse.operators.frames import literal_rows
from tillhouse.operators.merge import overwrite_changed_partitions
from tillhouse.operators.sieve import stashed_last_per_key
from tillhouse.plans.analytics.channels import aggregate_by_channel_month
from tillhouse.plans.analytics.customers import (
    compute_monthly_buyer_movements,
    score_buyers,
)
from tillhouse.plans.harmonized.history import build_customer_versions
from tillhouse.plans.harmonized.order_lines import (
    ORDER_LINES_LAYOUT,
    conform_order_lines,
)
from tillhouse.plans.period import CLOSING_DAY
from tillhouse.plans.quality.declared import MODEL_RELATIONSHIPS
from tillhouse.plans.quality.layers import run_relationship_tests
from tillhouse.plans.semantic.dimensions import (
    build_date_dimension,
    build_buyer_dimension,
    build_product_dimension,
)
from tillhouse.plans.semantic.facts import ORDERS_LAYOUT, build_orders_from_lines
from tillhouse.plans.staging.order_lines import (
    get_latest_market_lines,
    get_latest_shop_lines,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import compute_feed_fingerprint, read_feed, read_latest
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.table import LINEAGE_KEY, Layout

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelInputs:
    """Inputs available to a model besides its upstream models: the feeds and the build's as-of date.

    ``pick`` is the deduplication strategy for staging: a lazy plan for a view, or materialized once for the build.
    """

    spark: SparkSession
    data_dir: str
    as_of: date
    pick: LastPerKey = last_per_key

    def feed(self, name: str) -> DataFrame:
        """Read all rows of a feed."""
        return read_feed(self.spark, self.data_dir, name)

    def latest(self, name: str) -> DataFrame:
        """Read the latest version of each record in a typed feed."""
        return read_latest(self.spark, self.data_dir, name)


@dataclass(frozen=True)
class Model:
    """A warehouse view or table. ``define`` receives the inputs, then one DataFrame per upstream model in ``needs``.

    ``feeds`` and ``is_dated`` declare which inputs the model reads, which determines when it must be rebuilt.
    """

    name: str
    layer: Layer
    key: tuple[str, ...]
    define: Callable[..., DataFrame]
    needs: tuple[str, ...] = ()
    feeds: tuple[str, ...] = ()
    is_dated: bool = False
    key_is_unique: bool = True
    layout: Layout | None = None

    def test(self, df: DataFrame) -> int | None:
        """Validate the model's key, raising on failure. Return the row count if the check required a full scan."""
        if self.key_is_unique:
            return validate_key(df, self.key, self.name)
        # Only null keys can fail, and Parquet statistics let Spark skip row groups without nulls.
        validate_key(
            df.filter(reduce(or_, map(isnull, self.key))),
            self.key,
            self.name,
            is_unique=False,
        )
        return None


# Ordered by layer. Models depend only on earlier layers, so models in the same layer can be built concurrently.
MODELS = (
    Model(
        "stage_shop_lines",
        Layer.STAGING,
        ("order_item_id",),
        lambda ctx: get_latest_shop_lines(ctx.feed("shop_order_lines"), ctx.pick),
        feeds=("shop_order_lines",),
    ),
    Model(
        "stage_market_lines",
        Layer.STAGING,
        ("order_item_id",),
        lambda ctx: get_latest_market_lines(ctx.feed("market_order_pulls"), ctx.pick),
        feeds=("market_order_pulls",),
    ),
    Model(
        "conformed_order_lines",
        Layer.HARMONIZED,
        ("order_key",),
        lambda ctx, *staged: conform_order_lines(
            *staged, ctx.latest("pos_receipts"), ctx.latest("wholesale_orders")
        ),
        needs=("stage_shop_lines", "stage_market_lines"),
        feeds=("pos_receipts", "wholesale_orders"),
        key_is_unique=False,
        layout=ORDER_LINES_LAYOUT,
    ),
    Model(
        "customer_history_scd2",
        Layer.HARMONIZED,
        ("customer_id", "version_no"),
        lambda ctx: build_customer_versions(ctx.feed("shop_customer_rows")),
        feeds=("shop_customer_rows",),
    ),
    Model(
        "dim_date",
        Layer.SEMANTIC,
        ("calendar_date",),
        lambda ctx: build_date_dimension(
            ctx.feed("pos_receipts"),
            ctx.feed("wholesale_orders"),
            ctx.feed("payment_tx"),
        ),
        feeds=("pos_receipts", "wholesale_orders", "payment_tx"),
    ),
    Model(
        "dim_product",
        Layer.SEMANTIC,
        ("product_id",),
        lambda ctx: build_product_dimension(ctx.feed("market_catalog_rows")),
        feeds=("market_catalog_rows",),
    ),
    Model(
        "dim_buyer",
        Layer.SEMANTIC,
        ("buyer_id",),
        lambda ctx: build_buyer_dimension(
            ctx.feed("master_customers"), ctx.feed("master_accounts")
        ),
        feeds=("master_customers", "master_accounts"),
    ),
    Model(
        "fact_orders",
        Layer.SEMANTIC,
        ("channel_code", "order_id"),
        lambda ctx, lines_df: build_orders_from_lines(
            lines_df, ctx.feed("dated_rules")
        ),
        needs=("conformed_order_lines",),
        feeds=("dated_rules",),
        layout=ORDERS_LAYOUT,
    ),
    Model(
        "know_your_customer",
        Layer.ANALYTICS,
        ("buyer_id",),
        lambda ctx, orders_df: score_buyers(orders_df, ctx.as_of),
        needs=("fact_orders",),
        is_dated=True,
    ),
    Model(
        "know_your_base",
        Layer.ANALYTICS,
        ("order_month", "segment"),
        lambda ctx, orders_df: compute_monthly_buyer_movements(
            orders_df, ctx.feed("master_accounts")
        ),
        needs=("fact_orders",),
        feeds=("master_accounts",),
    ),
    Model(
        "know_your_sales_channel",
        Layer.ANALYTICS,
        ("channel_code", "order_month"),
        lambda _, orders_df: aggregate_by_channel_month(orders_df),
        needs=("fact_orders",),
    ),
)
_MODELS_BY_NAME = {model.name: model for model in MODELS}


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    select: Sequence[str] = (),
    as_of: date = CLOSING_DAY,
    revision: int = 0,
) -> DataFrame:
    """Build all models, or the models and layers in ``select``, and return each one's row count.

    Staging models become views. The others use write-audit-publish and record a fingerprint of their input files and
    upstream models. A model is not rebuilt while its fingerprint and ``revision`` are unchanged, which lets an
    interrupted build resume, and unchanged monthly partitions keep their files. If a model fails, its downstream models
    are skipped, the rest are built, and then the failure is raised. Finally, facts are checked for referential
    integrity against their dimensions, and orphan rows are stored as a report.
    """
    models = select_models(select)
    build = _WarehouseBuild(
        ModelInputs(spark, data_dir, as_of), Lake(spark, lake_dir), revision
    )
    failed_or_skipped: set[str] = set()
    failures: list[Exception] = []

    def try_build_model(model: Model) -> None:
        if failed_or_skipped.intersection(model.needs):
            logger.warning("Skipping %s, which needs a model that failed", model.name)
            failed_or_skipped.add(model.name)
            return
        try:
            build.make(model)
        except Exception as exc:
            exc.add_note(f"while building {model.name}")
            failures.append(exc)
            failed_or_skipped.add(model.name)

    for _, layer_models in groupby(models, key=lambda model: model.layer):
        run_concurrently(spark, try_build_model, layer_models)
    if failures:
        raise ExceptionGroup(
            f"These models were not built: {', '.join(sorted(failed_or_skipped))}",
            failures,
        )
    build.report_orphans(models)
    summary_rows = [
        (model.name, model.layer, build.row_count(model)) for model in models
    ]
    return literal_rows(
        spark, "model_name string, layer string, row_count bigint", summary_rows
    )


def select_models(selectors: Sequence[str]) -> list[Model]:
    """Return the models selected by name or layer, in build order. A trailing ``+`` adds all downstream models."""
    unknown = {name.removesuffix("+") for name in selectors} - {
        *_MODELS_BY_NAME,
        *(model.layer for model in MODELS),
    }
    if unknown:
        raise ValueError(
            f"There are no models or layers called {', '.join(sorted(unknown))}"
        )
    selected, expanded = [], set()
    for model in MODELS:
        if {f"{model.name}+", f"{model.layer}+"}.intersection(
            selectors
        ) or expanded.intersection(model.needs):
            expanded.add(model.name)
        if (
            not selectors
            or model.name in expanded
            or {model.name, model.layer}.intersection(selectors)
        ):
            selected.append(model)
    return selected


@dataclass(frozen=True)
class _WarehouseBuild:
    inputs: ModelInputs
    lake: Lake
    revision: int
    staged: dict[str, DataFrame] = field(default_factory=dict)
    feed_digests: dict[str, str] = field(default_factory=dict)
    row_counts: dict[str, int | None] = field(default_factory=dict)

    def make(self, model: Model) -> None:
        """Build one model, reusing its stored table if the inputs are unchanged."""
        # Fingerprint the inputs before reading them, so a file that lands mid-build counts as a change on the next run.
        fingerprint = self._digest_of_inputs(model)
        if model.layer is Layer.STAGING:
            self._define(model).createOrReplaceTempView(f"{model.layer}_{model.name}")
            self.staged[model.name] = model.define(
                replace(self.inputs, pick=stashed_last_per_key)
            )
            self._test_and_count(model, self.staged[model.name])
            return
        table = self.lake.table(model.layer, model.name, model.layout)
        if table.made_from().get("inputs") == fingerprint:
            logger.info("Keeping %s, whose inputs are unchanged", model.name)
            self.row_counts[model.name] = table.read_all().count()
        else:
            lineage = {"inputs": fingerprint, "feeds": self._feeds_behind(model)}
            # The audit reads back only the written files, so ignore its row count if existing files may be retained.
            audit = (
                model.test
                if table.exists() and any(table.partitions())
                else partial(self._test_and_count, model)
            )
            overwrite_changed_partitions(
                table, self._define(model), {LINEAGE_KEY: lineage}, audit
            )

    def report_orphans(self, models: Sequence[Model]) -> None:
        """Run the models' relationship tests. Orphans are expected with late-arriving dimensions, so they only warn."""
        model_dfs = {model.name: self._rows_of(model) for model in models}
        if tests := [
            test
            for test in MODEL_RELATIONSHIPS
            if test.child in model_dfs and test.parent in model_dfs
        ]:
            for result in run_relationship_tests(model_dfs, tests, self.lake).collect():
                self.row_counts[result.child_model] = result.total_rows
                if not result.passed:
                    logger.warning(
                        "%d rows of %s are not in %s",
                        result.orphan_rows,
                        result.child_model,
                        result.parent_model,
                    )

    def row_count(self, model: Model) -> int:
        """Return a built model's row count, reading the model only if no test has already counted its rows."""
        cached_count = self.row_counts.get(model.name)
        return self._rows_of(model).count() if cached_count is None else cached_count

    def _test_and_count(self, model: Model, df: DataFrame) -> None:
        self.row_counts[model.name] = model.test(df)

    def _define(self, model: Model) -> DataFrame:
        return model.define(
            self.inputs, *(self._rows_of(_MODELS_BY_NAME[name]) for name in model.needs)
        )

    def _rows_of(self, model: Model) -> DataFrame:
        if model.layer is not Layer.STAGING:
            return self.lake.table(model.layer, model.name).read_all()
        return (
            self.staged[model.name]
            if model.name in self.staged
            else self._define(model)
        )

    def _digest_of_inputs(self, model: Model) -> str:
        for name in set(model.feeds) - set(self.feed_digests):
            self.feed_digests[name] = compute_feed_fingerprint(
                self.inputs.spark, self.inputs.data_dir, name
            )
        feeds = [self.feed_digests[name] for name in model.feeds]
        parents = [self._version_of(_MODELS_BY_NAME[name]) for name in model.needs]
        return sha256(
            repr(
                (self.revision, model.is_dated and self.inputs.as_of, feeds, parents)
            ).encode()
        ).hexdigest()

    def _feeds_behind(self, model: Model) -> dict[str, str]:
        """Return the fingerprint of each upstream feed, using the recorded lineage for materialized parents."""
        fingerprints = {name: self.feed_digests[name] for name in model.feeds}
        for parent in (_MODELS_BY_NAME[name] for name in model.needs):
            if parent.layer is Layer.STAGING:
                fingerprints |= self._feeds_behind(parent)
            else:
                fingerprints |= (
                    self.lake.table(parent.layer, parent.name)
                    .made_from()
                    .get("feeds", {})
                )
        return fingerprints

    def _version_of(self, model: Model) -> str:
        if model.layer is Layer.STAGING:
            return self._digest_of_inputs(model)
        return repr(self.lake.table(model.layer, model.name).partition_versions())
