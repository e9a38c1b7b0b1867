"""DuckDB equivalents of the column expressions.

Each job package has a ``sql`` module with reference implementations in plain SQL, written for clarity rather than
scale. The tests compare job output against these queries. The library itself never runs them.
"""

MONEY = "DECIMAL(38, 9)"
CLOSING_TIME = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"


def trimmed(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')"


def null_if_blank(text: str) -> str:
    return f"nullif({trimmed(text)}, '')"


def clean_text(text: str) -> str:
    return (
        f"CASE WHEN {trimmed(text)} NOT IN ('', 'nan', 'none') THEN {trimmed(text)} END"
    )


def is_verified(text: str) -> str:
    return f"coalesce(lower({trimmed(text)}) IN ('true', '1', 'yes', 'y', 't') OR contains({text}, '@'), false)"


def full_name() -> str:
    return trimmed("coalesce(first_name, '') || ' ' || coalesce(last_name, '')")


def parse_time(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d"
    return rf"""TRY_CAST(CASE
        WHEN regexp_full_match({trimmed(text)}, '{pattern}(Z|[+-]\d\d:\d\d)') THEN {trimmed(text)}
        WHEN regexp_full_match({trimmed(text)}, '{pattern}') THEN {trimmed(text)} || 'Z' END AS TIMESTAMPTZ)"""


def parse_date(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({trimmed(text)}, '^\d{{4}}-\d\d-\d\d$') AS DATE)"


def parse_quantity(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({trimmed(text)}, '^-?\d{{1,9}}$') AS BIGINT)"


def parse_amount(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({trimmed(text)}, '^-?\d{{1,12}}(\.\d{{1,6}})?$') AS {MONEY})"


def parse_flag(text: str) -> str:
    return (
        f"CASE lower({trimmed(text)}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    )


def json_of_type(text: str, json_type: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = '{json_type}' THEN json({text}) END END"


def utc_day(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})::DATE"


def truncate_to_month(day: str) -> str:
    return f"date_trunc('month', {day})::DATE"


def round_to_cents(amount: str) -> str:
    return f"round({amount}, 2)::{MONEY}"


def round_to_cents_half_even(amount: str) -> str:
    return f"CASE WHEN abs({amount}) % 0.02 = 0.005 THEN trunc({amount}, 2) ELSE round({amount}, 2) END::{MONEY}"


def safe_divide(dividend: str, divisor: str) -> str:
    return f"({dividend})::DOUBLE / nullif({divisor}, 0)::DOUBLE"


def surrogate_key(*parts: str) -> str:
    length_prefixed = (
        f"coalesce(length({part}::VARCHAR) || ':' || {part}::VARCHAR, '-')"
        for part in parts
    )
    return f"sha256(concat_ws('|', {', '.join(length_prefixed)}))"


def latest_rows_per_key(relation: str, key: str, *order_by: str) -> str:
    order_clause = ", ".join(f"{column} DESC" for column in order_by)
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_clause}) = 1)"


TYPED_FEED_KEYS = {
    "pos_receipts": "receipt_id",
    "wholesale_orders": "order_id",
    "payment_tx": "payment_tx_id",
    "stock_moves": "tx_id",
    "price_list": "price_list_id",
}


def latest(feed: str) -> str:
    return latest_rows_per_key(
        feed, TYPED_FEED_KEYS[feed], "ingested_at", "ingestion_uuid"
    )


def elements(relation: str, column: str) -> str:
    return f"(SELECT *, unnest({column}) AS item, generate_subscripts({column}, 1)::INT AS line_no FROM {relation})"
