"""Expected results of the finance jobs, as DuckDB reference queries over the feeds."""

from tillhouse.functions import sql
from tillhouse.plans.semantic.sql import FACT_ORDERS, fx_rule_subquery

_PAYMENTS = (
    f"(SELECT *, {sql.utc_day('tx_ts')} AS tx_date FROM {sql.latest('payment_tx')})"
)
_ORDERS = f"(SELECT *, {sql.utc_day('order_ts')} AS order_date FROM {sql.latest('wholesale_orders')})"

PAYMENTS_IN_EURO = f"""
SELECT *, {sql.round_to_cents("amount * rate")} AS amount_eur FROM (
    SELECT payment_tx_id, tx_date, currency, amount,
        if(currency = 'EUR', NULL, {fx_rule_subquery("rule_id", "tx_date")}) AS rule_id,
        if(currency = 'EUR', 1, {fx_rule_subquery("rate", "tx_date")}) AS rate
    FROM {_PAYMENTS})"""

TAX_BY_JURISDICTION = f"""
WITH stated AS (
    SELECT product_id, {sql.json_of_type("attributes_json", "OBJECT")} ->> 'tax_category' AS category
    FROM {sql.latest_rows_per_key("market_catalog_rows", "product_id", "pull_date", "row_id")}
), lines AS (
    SELECT order_id, line_no, order_date, upper({sql.null_if_blank("company_country")}) AS jurisdiction,
        if(category IN ('reduced', 'zero'), category, 'standard') AS tax_category,
        {sql.round_to_cents("item.quantity * item.unit_price")} AS net_amount
    FROM {sql.elements(_ORDERS, "order_lines")}
    LEFT JOIN {sql.latest_rows_per_key("master_accounts", "account_id", "row_id")} ON account_id = org_account_id
    LEFT JOIN stated ON stated.product_id = item.product_id
), ruled AS (
    SELECT *, (
        SELECT rate FROM dated_rules r
        WHERE rule_kind = 'tax' AND r.jurisdiction = l.jurisdiction AND r.tax_category = l.tax_category
            AND rate IS NOT NULL AND valid_from <= order_date AND (valid_to IS NULL OR order_date <= valid_to)
        ORDER BY valid_from DESC, rule_id DESC LIMIT 1) AS own_rate
    FROM lines l
)
SELECT order_id, line_no, jurisdiction, tax_category,
    coalesce(own_rate, CASE tax_category WHEN 'standard' THEN 0.20 WHEN 'reduced' THEN 0.07 ELSE 0 END) AS rate,
    own_rate IS NULL AS is_default, net_amount, {sql.round_to_cents("net_amount * rate")} AS tax_amount
FROM ruled"""

CONTRACT_PRICE_AS_OF = f"""
SELECT order_id, line_no, item.product_id, item.unit_price, price_list_id, contract_price,
    item.unit_price - contract_price AS price_gap
FROM {sql.elements(_ORDERS, "order_lines")} l
LEFT JOIN {sql.latest("price_list")} p ON p.product_id = item.product_id AND p.currency = l.currency
    AND contract_price IS NOT NULL AND effective_from <= order_date
QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY effective_from DESC, price_list_id DESC) = 1"""

NET_SALES = f"""
WITH refunds AS (
    SELECT channel_code, order_id, sum(amount) AS refunded FROM (
        SELECT channel_code, order_id, amount FROM {_PAYMENTS} WHERE tx_type = 'refund' AND channel_code <> 'POS'
        UNION ALL SELECT 'POS', receipt_id, item.amount FROM {sql.elements(sql.latest("pos_receipts"), "return_lines")})
    GROUP BY ALL
)
SELECT channel_code, {sql.truncate_to_month("order_date")} AS order_month, currency, count(*) AS order_count,
    count(refunded) AS refunded_orders, sum(amount) AS gross_amount, coalesce(sum(refunded), 0) AS refund_amount,
    gross_amount - refund_amount AS net_amount
FROM ({FACT_ORDERS}) LEFT JOIN refunds USING (channel_code, order_id) GROUP BY channel_code, order_month, currency"""

SETTLEMENT_NET_OF_FEES = f"""
SELECT *, payment_amount - refund_amount - fee_amount AS net_payout,
    {sql.safe_divide("fee_amount", "payment_amount")} AS fee_share
FROM (
    SELECT settlement_id, currency, min(tx_date) AS first_tx_date, max(tx_date) AS last_tx_date,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(amount) FILTER (tx_type = 'payment'), 0) AS payment_amount,
        coalesce(sum(amount) FILTER (tx_type = 'refund'), 0) AS refund_amount,
        coalesce(sum(fee_amount), 0) AS fee_amount
    FROM {_PAYMENTS} WHERE channel_code = 'AMZ' GROUP BY ALL)"""

FACT_ORDER_TO_CASH = f"""
WITH paid AS (
    SELECT order_id, tx_date, amount, sum(amount) OVER (PARTITION BY order_id ORDER BY tx_date) AS so_far
    FROM {_PAYMENTS} WHERE channel_code = 'WS' AND tx_type = 'payment' AND tx_ts IS NOT NULL AND amount IS NOT NULL
)
SELECT *, (last_ship_date - order_date)::INT AS days_to_ship, (settled_date - invoice_date)::INT AS days_to_cash
FROM (
    SELECT order_id, order_date, coalesce(list_sum([l.quantity FOR l IN order_lines]), 0)::BIGINT AS ordered_units,
        coalesce(list_sum([s.quantity FOR s IN shipments]), 0)::BIGINT AS shipped_units,
        list_max([s.ship_date FOR s IN shipments]) AS last_ship_date, invoice_date,
        coalesce((SELECT sum(amount) FROM paid WHERE paid.order_id = o.order_id), 0) AS paid_amount,
        (SELECT min(tx_date) FROM paid WHERE paid.order_id = o.order_id AND so_far >= amount_due) AS settled_date
    FROM {_ORDERS} o)"""

RECEIVABLES_AGEING = f"""
SELECT order_id, invoice_id, org_account_id, currency, amount_due, paid_amount, amount_due - paid_amount AS open_amount,
    (DATE '2025-06-30' - due_date)::INT AS days_overdue,
    CASE WHEN due_date IS NULL THEN 'unknown' WHEN days_overdue > 90 THEN 'over 90' WHEN days_overdue > 60 THEN '61-90'
        WHEN days_overdue > 30 THEN '31-60' WHEN days_overdue > 0 THEN '1-30' ELSE 'current' END AS age_bucket
FROM (
    SELECT *, coalesce((
        SELECT sum(CASE tx_type WHEN 'payment' THEN amount WHEN 'refund' THEN -amount END) FROM {_PAYMENTS} p
        WHERE p.invoice_id = o.invoice_id AND tx_date <= DATE '2025-06-30'), 0) AS paid_amount
    FROM {_ORDERS} o WHERE invoice_id IS NOT NULL AND invoice_date <= DATE '2025-06-30')
WHERE open_amount > 0"""

CREDIT_LIMIT_EXPOSURE = f"""
WITH invoiced AS (
    SELECT * FROM {_ORDERS} WHERE org_account_id IS NOT NULL AND invoice_date IS NOT NULL AND amount_due IS NOT NULL
), entries AS (
    SELECT org_account_id, invoice_date AS d, amount_due AS change FROM invoiced
    UNION ALL
    SELECT org_account_id, tx_date, if(tx_type = 'refund', amount, -amount)
    FROM {_PAYMENTS} JOIN invoiced USING (order_id)
    WHERE channel_code = 'WS' AND tx_type IN ('payment', 'refund') AND tx_ts IS NOT NULL AND amount IS NOT NULL
), balances AS (
    SELECT *, sum(change) OVER (PARTITION BY org_account_id ORDER BY d) AS balance FROM entries
)
SELECT org_account_id, company_credit_limit AS credit_limit, arg_max(balance, d) AS closing_balance,
    max(balance) AS peak_balance, first(d ORDER BY balance DESC, d) AS peak_date,
    min(d) FILTER (balance > company_credit_limit) AS first_breach_date
FROM balances LEFT JOIN {sql.latest_rows_per_key("master_accounts", "account_id", "row_id")} ON account_id = org_account_id
GROUP BY ALL"""
