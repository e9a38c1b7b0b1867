"""Currency conversion to euros using effective-dated exchange rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tillhouse.functions.dates import utc_day
from tillhouse.functions.money import at_rate
from tillhouse.operators.temporal import join_effective_rule
from tillhouse.sources.feeds import read_feed, read_latest

EURO = "EUR"


def payments_in_euro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment and refund to euros and record the exchange rate rule applied.

    The rule ID makes each conversion auditable, and non-euro rows without one reveal gaps in rate coverage.
    """
    payments = read_latest(spark, data_dir, "payment_tx")
    dated_payments = payments.select(
        "payment_tx_id", utc_day("tx_ts").alias("tx_date"), "currency", "amount"
    )
    return with_euro_amount(
        dated_payments, read_feed(spark, data_dir, "dated_rules"), "tx_date"
    )


def with_euro_amount(df: DataFrame, rules: DataFrame, date_col: str) -> DataFrame:
    """Add ``rule_id``, ``rate`` and ``amount_eur`` to a DataFrame with ``currency`` and ``amount`` columns.

    The added columns are null if no rate is effective on ``date_col``. There is no fallback to another date's rate or
    to an inverse rate.
    """
    rates = rules.filter(
        (col("rule_kind") == "fx") & (col("to_currency") == EURO) & isnotnull("rate")
    )
    rates = rates.select(
        col("from_currency").alias("currency"),
        "rule_id",
        "rate",
        "valid_from",
        "valid_to",
    )
    is_euro = col("currency") == EURO
    with_rates = join_effective_rule(df, rates.filter(~is_euro), ["currency"], date_col)
    with_rates = with_rates.withColumn("rate", when(is_euro, 1).otherwise(col("rate")))
    return with_rates.withColumn("amount_eur", at_rate("amount", "rate"))
