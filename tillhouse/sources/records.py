"""Parse landed JSON records into typed columns using the contract of their target raw table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    from_json,
    isnull,
    left,
    lit,
    schema_of_variant,
    when,
)

from tillhouse.functions.documents import parse_json_strict, string_struct_schema
from tillhouse.functions.money import MONEY
from tillhouse.functions.parsing import (
    parse_amount,
    parse_date,
    parse_quantity,
    parse_time,
)
from tillhouse.functions.text import trimmed
from tillhouse.operators.dedup import last_per_key
from tillhouse.operators.frames import compute_once
from tillhouse.sources.catalog import common, marketplace, stores, web_shop, wholesale
from tillhouse.sources.contracts import TableContract
from tillhouse.sources.feeds import read_feed

# Raw tables that are loaded only from landed records.
RECORD_TABLES = {
    contract.name: contract
    for contract in (
        *(
            marketplace.SHIPMENT_ITEM,
            marketplace.INVENTORY_DAILY,
            marketplace.RETURNS,
            marketplace.REIMBURSEMENTS,
        ),
        *(
            marketplace.INVENTORY_AGED,
            marketplace.STRANDED_INVENTORY,
            marketplace.STORAGE_FEES,
        ),
        *(
            web_shop.FULFILLMENT,
            web_shop.PRODUCT,
            web_shop.DISCOUNT_CODES,
            web_shop.INVENTORY_LEVELS,
        ),
        *(web_shop.ABANDONED_CHECKOUTS, web_shop.LOCATIONS),
        *(
            stores.STORE,
            stores.PRODUCT_CATEGORY,
            stores.CUSTOMER_LOYALTY,
            stores.PURCHASE_ORDERS,
            stores.DISCOUNTS,
        ),
        stores.PRODUCT,
        *(
            wholesale.ACCOUNT,
            wholesale.CONTRACT,
            wholesale.RETURNS,
            wholesale.PURCHASE_ORDERS,
            wholesale.QUOTES,
        ),
        wholesale.WAREHOUSE,
        *(
            common.BRAND,
            common.SUPPLIER,
            common.CAMPAIGN,
            common.PROMOTION,
            common.FX_RATE,
            common.TAX_RULE,
        ),
    )
}

_LINEAGE_COLUMNS = (
    "ingested_at",
    "load_at",
    "load_id",
    "source_file",
    "source_ts",
    "ingestion_uuid",
)
_PARSERS = {
    "string": lambda col: col,
    "bigint": parse_quantity,
    MONEY: parse_amount,
    "double": lambda col: parse_amount(col).cast("double"),
    "timestamp": parse_time,
    "date": parse_date,
    "boolean": lambda col: when(
        trimmed(col).isin("true", "false"), trimmed(col) == "true"
    ),
}


def get_record_fields(contract: TableContract) -> dict[str, str]:
    """Map a record's field names to their types, excluding the lineage columns added at ingestion."""
    return {
        name: dtype
        for name, dtype in contract.declared_types.items()
        if name not in _LINEAGE_COLUMNS
    }


def parse_records(landed_df: DataFrame, contract: TableContract) -> DataFrame:
    """Parse each ``record`` into typed columns and add an ``is_readable`` validity flag.

    A record is valid if it is a single complete JSON object and each declared field is null, missing or well-formed
    for its type. Arrays and objects are invalid for every type. Undeclared fields are ignored.
    """
    field_types = get_record_fields(contract)
    raw_cols = {name: F.col("_texts")[name] for name in field_types}
    parsed_df = compute_once(
        landed_df, _texts=parse_json_strict("record", string_struct_schema(field_types))
    )
    typed_df = compute_once(
        parsed_df,
        **{
            name: _PARSERS[dtype](raw_cols[name]) for name, dtype in field_types.items()
        },
    )
    error_flags = [
        (
            _is_nested(name, raw_cols[name])
            if dtype == "string"
            else raw_cols[name].isNotNull() & isnull(name)
        )
        for name, dtype in field_types.items()
    ]
    return typed_df.withColumn(
        "is_readable", ~array_contains(array(isnull("_texts"), *error_flags), True)
    ).drop("_texts")


def read_latest_records(
    spark: SparkSession, data_dir: str, contract: TableContract, key: str | None = None
) -> DataFrame:
    """Read the latest valid record per ``key`` (the primary key by default), dropping records with a null key."""
    key = key or contract.key
    landed_df = read_feed(spark, data_dir, "source_records").filter(
        F.col("raw_table") == contract.name
    )
    valid_df = (
        parse_records(landed_df, contract).filter("is_readable").dropna(subset=[key])
    )
    return last_per_key(valid_df, [key], ["ingested_at", "row_id"]).select(
        *get_record_fields(contract)
    )


def _is_nested(name: str, raw_col: Column) -> Column:
    """Check whether a field is a JSON object or array, reparsing it as a variant to rule out strings containing JSON."""
    json_type = schema_of_variant(from_json("record", f"`{name}` variant")[name])
    return when(
        left(raw_col, lit(1)).isin("{", "["), ~json_type.eqNullSafe("STRING")
    ).otherwise(False)
