"""The stock ledger. A *movement* changes a product's stock at a location; a physical *count* only records it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from tillhouse.operators.running import with_running_aggregates, max_before, running_sum
from tillhouse.operators.temporal import as_of_join
from tillhouse.sources.feeds import read_latest

POSITION_KEY = ("product_id", "location_id")
LEDGER_COLUMNS = ("tx_id", *POSITION_KEY, "tx_date", "quantity")

_LEDGER_ORDER = ("tx_date", "tx_id")


def stock_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running balance in transaction date order, not arrival order, and flag movements causing a stockout.

    A negative balance means that goods were issued without a recorded receipt.
    """
    movements = filter_stock_movements(read_latest(spark, data_dir, "stock_moves"))
    ledger = with_running_aggregates(
        movements, POSITION_KEY, _LEDGER_ORDER, {"balance": running_sum("quantity")}
    )
    return ledger.withColumn(
        "ran_out", (col("balance") <= 0) & (col("balance") - col("quantity") > 0)
    )


def stock_count_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock count's variance from that day's book balance, and its change since the previous count.

    Counts never adjust the book balance, so a variance carries forward; its change shows the shrinkage between counts.
    """
    transactions = read_latest(spark, data_dir, "stock_moves")
    position_window = Window.partitionBy(*POSITION_KEY).orderBy("tx_date")
    balance = F.sum(col("units_in") - col("units_out")).over(position_window)
    book_balances = aggregate_daily_flows(filter_stock_movements(transactions)).select(
        *POSITION_KEY, "tx_date", balance.alias("book_balance")
    )

    counts = filter_stock_counts(transactions).withColumnRenamed("quantity", "counted")
    variances = as_of_join(
        counts, book_balances, POSITION_KEY, "tx_date", "tx_date"
    ).fillna({"book_balance": 0})
    variances = variances.withColumn(
        "variance_units", col("counted") - col("book_balance")
    )
    aggregates = {"previous": max_before(struct(*_LEDGER_ORDER, "variance_units"))}
    with_previous = with_running_aggregates(
        variances, POSITION_KEY, _LEDGER_ORDER, aggregates
    )
    variance_change = col("variance_units") - col("previous.variance_units")
    return with_previous.withColumn("variance_change", variance_change).drop("previous")


def filter_stock_movements(transactions: DataFrame) -> DataFrame:
    """Return the transactions that change stock, dropping rows with a null in any ledger column."""
    return (
        transactions.filter(col("tx_type") != "count").select(*LEDGER_COLUMNS).dropna()
    )


def filter_stock_counts(transactions: DataFrame) -> DataFrame:
    """Return the end-of-day physical stock counts, dropping rows with a null in any ledger column."""
    return (
        transactions.filter(col("tx_type") == "count").select(*LEDGER_COLUMNS).dropna()
    )


def aggregate_daily_flows(movements: DataFrame) -> DataFrame:
    """Sum units in and out per position and day. Reducing each position to one row per day limits downstream skew."""
    return movements.groupBy(*POSITION_KEY, "tx_date").agg(
        F.sum(greatest("quantity", lit(0))).alias("units_in"),
        F.sum(greatest(-col("quantity"), lit(0))).alias("units_out"),
    )
