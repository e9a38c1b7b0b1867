"""Enrich orders with buyer details. ``customer_id`` can reference a private customer, a business account or both."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from tillhouse.functions.text import full_name
from tillhouse.operators.joins import lookup_join

_NULL_KEY_SALT_BUCKETS = 64


def with_buyer_details(
    orders: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    nulls_match: bool,
    name_by_flag: bool = False,
) -> DataFrame:
    """Add ``buyer_name``, ``buyer_email``, ``shipping_address_json`` and the ids of the matching lookup rows.

    The company name is used when present or, with ``name_by_flag``, when the order's ``is_b2b`` is true. The customer's
    email and address take precedence over the account's. Unmatched orders are kept, and duplicate lookup keys fan out
    the matching orders.
    """
    customer_lookup = customers.select(
        "customer_id",
        col("row_id").alias("customer_row_id"),
        "first_name",
        "last_name",
        "email",
        "address_json",
    )
    account_lookup = accounts.select(
        "account_id",
        col("row_id").alias("account_row_id"),
        "company_name",
        "company_email",
        "company_address",
    )
    joined = _join_buyers(
        _join_buyers(orders, customer_lookup, "customer_id", nulls_match),
        account_lookup,
        "account_id",
        nulls_match,
    )

    customer_name = full_name("first_name", "last_name")
    if name_by_flag:
        buyer_name = when(col("is_b2b"), coalesce("company_name", lit(""))).otherwise(
            customer_name
        )
    else:
        buyer_name = coalesce("company_name", customer_name)
    return joined.select(
        *orders.columns,
        "customer_row_id",
        "account_row_id",
        buyer_name.alias("buyer_name"),
        coalesce("email", "company_email").alias("buyer_email"),
        coalesce("address_json", "company_address").alias("shipping_address_json"),
    )


def _join_buyers(
    orders: DataFrame, buyers: DataFrame, join_key: str, nulls_match: bool
) -> DataFrame:
    """Left join orders to buyers. In a null-safe join all null keys match, so they are salted to avoid skew."""
    if not nulls_match:
        return lookup_join(orders, buyers, {"customer_id": join_key})
    order_salt = when(
        isnull("customer_id"),
        pmod(F.hash(*orders.columns), lit(_NULL_KEY_SALT_BUCKETS)),
    ).otherwise(0)
    buyer_salts = sequence(
        lit(0), when(isnull(join_key), _NULL_KEY_SALT_BUCKETS - 1).otherwise(0)
    )
    orders = orders.withColumn("salt", order_salt)
    buyers = buyers.withColumn("salt", explode(buyer_salts))
    return lookup_join(
        orders, buyers, {"customer_id": join_key, "salt": "salt"}, nulls_match=True
    ).drop("salt")
