"""Raw table contracts shared by all channels."""

from tillhouse.sources.contracts import TableContract

BRAND = TableContract(
    "raw_brand",
    "ingested_at timestamp, brand_id string, brand_name string",
    cluster_by=("brand_id",),
    unique=("brand_id",),
)
SUPPLIER = TableContract(
    "raw_supplier",
    "ingested_at timestamp, supplier_id string, supplier_name string, country string",
    cluster_by=("supplier_id",),
    unique=("supplier_id",),
)
CAMPAIGN = TableContract(
    "raw_campaign",
    "ingested_at timestamp, campaign_id string, name string, channel string, start_ts timestamp, end_ts timestamp",
    cluster_by=("campaign_id",),
    unique=("campaign_id",),
)
PROMOTION = TableContract(
    "raw_promotion",
    """ingested_at timestamp, promotion_id string, promo_code string, promo_type string, discount_type string,
    discount_value bigint, start_ts timestamp, end_ts timestamp""",
    cluster_by=("promotion_id",),
    unique=("promotion_id",),
)
FX_RATE = TableContract(
    "raw_fx_rate",
    """ingested_at timestamp, from_currency string, to_currency string, rate decimal(38,9), valid_from date,
    valid_to date""",
)
TAX_RULE = TableContract(
    "raw_tax_rule",
    """ingested_at timestamp, jurisdiction string, tax_category string, rate decimal(38,9), valid_from date,
    valid_to date""",
)
