"""Standardized customer and account records, prior to entity resolution."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.documents import parse_json_strict, string_struct_schema
from tillhouse.functions.text import cleaned, non_blank
from tillhouse.operators.dedup import last_per_key
from tillhouse.operators.frames import compute_once, require_min_rows, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sampling import sample_with_replacement
from tillhouse.sources.feeds import read_feed
from tillhouse.sources.seeds import DEFAULT_ADDRESS


def flatten_customer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the address JSON of each exported customer row into columns.

    ``address_state`` is ``parsed``, ``default`` if the address is missing, or ``invalid`` if the value is not a single
    well-formed JSON object. Invalid values are not partially parsed.
    """
    address_json = cleaned("addresses_json")
    parsed = compute_once(
        read_feed(spark, data_dir, "shop_customer_rows"),
        is_missing=address_json.isNull(),
        address=parse_json_strict(address_json, string_struct_schema(DEFAULT_ADDRESS)),
    )
    is_missing = col("is_missing")
    address = col("address")
    return parsed.select(
        "row_id",
        cleaned("id").alias("customer_id"),
        when(is_missing, "default")
        .when(address.isNull(), "invalid")
        .otherwise("parsed")
        .alias("address_state"),
        *(
            when(is_missing, DEFAULT_ADDRESS[name]).otherwise(address[name]).alias(name)
            for name in DEFAULT_ADDRESS
        ),
    )


def buyer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union individual customers and business accounts, adding a row count per id. Fails if the result is empty."""

    def read_buyers(
        feed: str, is_b2b: bool, id_column: str, email_column: str, country_column: str
    ) -> DataFrame:
        df = read_feed(spark, data_dir, feed).select(
            lit(is_b2b), "row_id", id_column, email_column, country_column
        )
        return df.toDF(
            "is_b2b", "source_row_id", "buyer_id", "email", "country"
        ).filter(col("buyer_id") != "")

    buyers = union_all(
        [
            read_buyers("master_customers", False, "customer_id", "email", "country"),
            read_buyers(
                "master_accounts",
                True,
                "account_id",
                "company_email",
                "company_country",
            ),
        ]
    )
    id_counts = (
        require_min_rows(buyers, "The buyer directory")
        .groupBy("buyer_id")
        .agg(count("*").alias("rows_with_id"))
    )
    return lookup_join(buyers, id_counts, ["buyer_id"])


def sample_customers(
    spark: SparkSession, data_dir: str, *, draws: int = 200, seed: int = 42
) -> DataFrame:
    """Sample customer rows with replacement, filling blank addresses with the default address.

    The sample is deterministic for a given seed and input, so it is suitable for spot checks and test exports.
    """
    sampled = sample_with_replacement(
        read_feed(spark, data_dir, "master_customers"), "row_id", draws, seed
    )
    address = when(
        non_blank("address_json").isNull(), json.dumps(DEFAULT_ADDRESS)
    ).otherwise(col("address_json"))
    return sampled.select(
        "draw_no", "row_id", "customer_id", "email", address.alias("address_json")
    )


def deduplicate_lookup(lookup: DataFrame, id_column: str) -> DataFrame:
    """Keep the latest row per trimmed id in a manually maintained lookup table. Rows without an id are dropped."""
    rows_with_id = compute_once(lookup, **{id_column: non_blank(id_column)}).dropna(
        subset=[id_column]
    )
    return last_per_key(rows_with_id, [id_column], ["row_id"])
