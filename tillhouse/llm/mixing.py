"""Mix data sources according to target weights.

A source whose target exceeds its size is first upsampled in full epochs. The remainder of its target is filled by
weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document's sampling key is an exponential
draw divided by its quality weight, and documents are selected in key order until the budget is exhausted.

Only narrow rows are sorted, in balanced partitions, so neither a large source nor a large number of sources causes skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.frames import unique_column_name, materialize, deterministic_uniform
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import (
    with_running_aggregates,
    running_count,
    running_sum,
)


def cycle_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to sources in code point order, nulls last. Return ``source`` and ``weight``."""
    ranked = with_running_aggregates(
        docs.select("source").distinct(),
        [],
        [asc_nulls_last("source")],
        {"rank": running_count()},
    )
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def source_targets(
    docs: DataFrame, weights: DataFrame, budget_share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Allocate ``budget_share`` times the total ``size`` by weight. Return ``source``, ``source_size`` and ``target``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources
    by weight. A source without a positive weight gets a zero target. Weights of duplicate source entries are summed.
    """
    sizes = docs.groupBy("source").agg(F.sum(_size()).alias("source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = lookup_join(sizes, positive_weights, ["source"], nulls_match=True)
    sources = materialize(
        sources.withColumn("cap", col("source_size") * max_epochs), "sources"
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    # Water-filling: sources reach their caps in order of cap / weight. For each source, compute the budget per unit of
    # weight assuming only the preceding sources are capped. Each estimate is a lower bound and one is exact, so take the max.
    aggregates = {"caps": running_sum("cap"), "weights": running_sum("weight")}
    running_totals = with_running_aggregates(
        sources.filter("weight > 0"),
        [],
        [col("cap") / col("weight"), "source"],
        aggregates,
    )
    remaining_budget = budget_share * (total_size or 0) - (col("caps") - col("cap"))
    (budget_per_weight,) = running_totals.agg(
        F.max(
            remaining_budget / ((total_weight or 0) - (col("weights") - col("weight")))
        )
    ).first()
    target = least(
        col("cap").cast("double"),
        coalesce("weight", lit(0.0)) * (budget_per_weight or 0.0),
    )
    return sources.select("source", "source_size", target.alias("target"))


def plan_mix(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add to ``targets`` the number of full ``epochs`` and ``cutoff``, the largest sampling key given an extra copy.

    ``docs`` must have ``doc_id``, ``source``, ``size`` and ``quality``. The document at the budget boundary is selected
    if at least half of it fits, so a source misses its target by at most half a document. When several rows tie at the
    cutoff, ``surplus`` counts those that do not fit.
    """
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    budgets = targets.withColumns(
        {"epochs": epochs, "rest": col("target") - epochs * col("source_size")}
    )
    by_key = docs.filter(_size() > 0).groupBy(
        "source", _sampling_key(seed).alias("key")
    )
    key_totals = by_key.agg(F.sum("size").alias("size"), count("*").alias("rows"))
    running_totals = with_running_aggregates(
        key_totals, ["source"], ["key"], {"reached": running_sum("size")}
    )
    running_totals = lookup_join(
        running_totals,
        budgets.select("source", "rest"),
        ["source"],
        "inner",
        nulls_match=True,
    )
    surplus = greatest(
        ceil((col("reached") - col("rest")) * col("rows") / col("size") - 0.5), lit(0)
    )
    within_budget = running_totals.filter(surplus < col("rows"))
    cutoffs = within_budget.groupBy("source").agg(
        F.max("key").alias("cutoff"), F.max(surplus).alias("surplus")
    )
    return materialize(
        lookup_join(budgets.drop("rest"), cutoffs, ["source"], nulls_match=True),
        "mix-plan",
    )


def apply_mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the number of times each document appears in the mix.

    ``seed`` must match the seed used for the plan. Null is treated as a regular source. Documents with null or zero
    size get no copies, and those with null or zero quality are sampled last within their source. When rows tie on the
    sampling key, as duplicates do, only as many as fit the budget are selected.
    """
    plan_col = unique_column_name(docs, "plan")
    plan_entries = plan.select(
        "source",
        struct("source_size", "target", "epochs", "cutoff", "surplus").alias(plan_col),
    )
    source_plan = col(plan_col)
    extra_copy = coalesce(_sampling_key(seed) <= source_plan.cutoff, lit(False)).cast(
        "long"
    )
    copies = when(
        _size() > 0, coalesce(source_plan.epochs, lit(0)) + extra_copy
    ).otherwise(0)
    docs_with_plan = lookup_join(docs, plan_entries, ["source"], nulls_match=True)
    mixed = docs_with_plan.withColumns(
        {
            "source_size": source_plan.source_size,
            "target": source_plan.target,
            "copies": copies,
        }
    )
    if not plan.filter("surplus > 0").isEmpty():
        is_tied = coalesce(
            (source_plan.surplus > 0) & (_sampling_key(seed) == source_plan.cutoff),
            lit(False),
        )
        mixed = mixed.filter(~is_tied).union(
            _remove_surplus_copies(mixed.filter(is_tied), source_plan.surplus)
        )
    return mixed.drop(plan_col)


def repeat_and_shuffle(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row ``copies`` times and shuffle deterministically to separate copies and interleave sources."""
    epoch_col = unique_column_name(mixed, "epoch")
    repeated = mixed.filter("copies > 0").withColumn(
        epoch_col, explode(sequence(lit(1), "copies"))
    )
    shuffle_key = xxhash64(lit(seed), "doc_id", "text", epoch_col)
    return (
        repeated.repartition(shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .drop(epoch_col)
    )


def _remove_surplus_copies(tied_rows: DataFrame, surplus: Column) -> DataFrame:
    """Decrement ``copies`` on ``surplus`` rows per source. A unique id lets identical rows spread across partitions."""
    rows = tied_rows.select(
        "source",
        struct("*").alias("row"),
        monotonically_increasing_id().alias("serial"),
    )
    rows = materialize(
        rows.withColumn("content", xxhash64(col("row").cast("string"))), "tied-rows"
    )
    numbered = with_running_aggregates(
        rows, ["source"], ["content", "serial"], {"number": running_count()}
    )
    row_number_col = unique_column_name(tied_rows, "number")
    numbered = numbered.select("row.*", col("number").alias(row_number_col))
    return numbered.withColumn(
        "copies", col("copies") - (col(row_number_col) <= surplus).cast("long")
    ).drop(row_number_col)


def _size() -> Column:
    return greatest(col("size").cast("long"), lit(0))


def _sampling_key(seed: int) -> Column:
    draw = -log(deterministic_uniform(seed, "doc_id", "size", "quality"))
    return when(
        (col("quality") > 0) & ~isnan("quality"), draw / col("quality")
    ).otherwise(draw * 1e300)
