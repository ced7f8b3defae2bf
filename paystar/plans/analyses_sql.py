"""Reference SQL (DuckDB dialect) for the standard analyses, used to test them."""

from __future__ import annotations

from paystar.plans.star_sql import STAR_CTES, cents_sql, mean_sql, pct_sql, ratio_sql

_W = f"WITH {STAR_CTES}"
_OK = "status = 'Success'"


def _share(key: str) -> str:
    return f"""{_W}, g AS (SELECT {key}, count(*) AS txn_count FROM fact GROUP BY {key})
SELECT {key}, txn_count, {pct_sql('txn_count', '(SELECT sum(txn_count) FROM g)')} AS pct FROM g"""


CURRENCY_MIX = _share("currency")

PURPOSE_DISTRIBUTION = f"{_W} SELECT purpose, count(*) AS txn_count FROM fact GROUP BY purpose"

BALANCE_FLAG_RATE = _share("amount_exceeds_balance")

ACCOUNT_UNIQUENESS = f"""{_W} SELECT count(*) AS total_rows,
 count(DISTINCT customer_account_number) AS unique_customers,
 count(DISTINCT merchant_account_number) AS unique_merchants FROM fact"""

SPEND_BY_PURPOSE = f"""{_W} SELECT purpose, count(*) AS txn_count, round(sum(amount), 2)::DOUBLE AS total_spend,
 {mean_sql('sum(amount)', 'count(*)')} AS avg_ticket_size
FROM fact WHERE {_OK} GROUP BY purpose ORDER BY sum(amount) DESC"""

SPEND_BY_TYPE = f"""{_W}, g AS (SELECT transaction_type, count(*) AS txn_count, sum(amount) AS t
 FROM fact WHERE {_OK} GROUP BY transaction_type)
SELECT transaction_type, txn_count, t::DOUBLE AS total_spend,
 {pct_sql('txn_count', '(SELECT sum(txn_count) FROM g)')} AS pct_of_txns FROM g"""

SPEND_BY_MERCHANT = f"""{_W} SELECT merchant_name, count(*) AS txn_count, sum(amount)::DOUBLE AS total_received,
 {mean_sql('sum(amount)', 'count(*)')} AS avg_ticket_size
FROM fact WHERE {_OK} GROUP BY merchant_name ORDER BY sum(amount) DESC"""

SPEND_BY_CITY = f"""{_W} SELECT city, count(*) AS txn_count, sum(amount)::DOUBLE AS total_spend
FROM fact WHERE {_OK} GROUP BY city ORDER BY sum(amount) DESC"""

_BAND = (
    "CASE WHEN customer_age < 30 THEN '20-29' WHEN customer_age < 40 THEN '30-39' "
    "WHEN customer_age < 50 THEN '40-49' ELSE '50-59' END"
)

SPEND_BY_AGE_GENDER = f"""{_W} SELECT {_BAND} AS age_group, gender, count(*) AS txn_count,
 {mean_sql('sum(amount)', 'count(*)')} AS avg_ticket_size
FROM fact WHERE {_OK} GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST"""

DEVICE_METHOD_USAGE = f"""{_W} SELECT device_type, payment_method, count(*) AS txn_count,
 sum(amount)::DOUBLE AS total_spend FROM fact WHERE {_OK} GROUP BY 1, 2 ORDER BY 3 DESC"""

_DAY_TYPE = "CASE WHEN dayofweek(txn_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END"

WEEKDAY_WEEKEND_SPEND = f"""{_W} SELECT {_DAY_TYPE} AS day_type, count(*) AS txn_count,
 {mean_sql('sum(amount)', 'count(*)')} AS avg_ticket_size, sum(amount)::DOUBLE AS total_spend
FROM fact WHERE {_OK} GROUP BY 1"""

SPEND_BY_PAYMENT_MODE = f"""{_W} SELECT payment_mode, count(*) AS txn_count,
 {mean_sql('sum(amount)', 'count(*)')} AS avg_ticket_size FROM fact WHERE {_OK} GROUP BY 1"""

TOP_BALANCE_BREACHES = f"""{_W} SELECT transaction_id, txn_time, amount::DOUBLE AS amount,
 remaining_balance::DOUBLE AS remaining_balance, purpose, status
FROM fact WHERE amount_exceeds_balance = 1
ORDER BY amount - remaining_balance DESC, transaction_id LIMIT 50"""

ZSCORE_OUTLIERS = f"""{_W}, ok AS (SELECT *, amount::DOUBLE AS x FROM fact WHERE {_OK} AND purpose IS NOT NULL),
s AS (SELECT purpose, avg(x) AS m, stddev_pop(x) AS sd FROM ok GROUP BY purpose HAVING stddev_pop(x) > 0),
z AS (SELECT ok.*, (x - m) / sd AS z FROM ok JOIN s USING (purpose))
SELECT transaction_id, txn_time, purpose, x AS amount, round(z, 2) AS z_score
FROM z WHERE abs(z) > 3 ORDER BY z_score DESC, transaction_id"""

BANK_FAILURE_RATE = f"""{_W}, g AS (SELECT sent_bank_id, count(*) AS total_txns,
 count(*) FILTER (WHERE status = 'Failed') AS failed_txns FROM fact
 WHERE sent_bank_id IS NOT NULL GROUP BY 1)
SELECT b.bank_name, g.total_txns, g.failed_txns, {pct_sql('g.failed_txns', 'g.total_txns')} AS failure_rate_pct
FROM g JOIN dim_bank b ON b.bank_id = g.sent_bank_id ORDER BY 4 DESC"""

FOREIGN_CURRENCY_SPEND = f"""{_W} SELECT currency, count(*) AS txn_count, sum(amount)::DOUBLE AS total_amount
FROM fact WHERE {_OK} AND currency IS NOT NULL AND currency <> 'INR' GROUP BY 1 ORDER BY 3 DESC"""

TOP_FAILED_TRANSACTIONS = f"""{_W} SELECT transaction_id, txn_time, amount::DOUBLE AS amount, purpose,
 merchant_name, city FROM fact WHERE status = 'Failed' ORDER BY amount DESC, transaction_id LIMIT 20"""

MONTHLY_TREND = f"""{_W} SELECT CAST(month(txn_date) AS INTEGER) AS month, strftime(make_date(2000, month(txn_date), 1), '%b') AS month_name,
 count(*) AS txn_count, sum(amount)::DOUBLE AS total_value FROM fact WHERE {_OK} GROUP BY 1, 2 ORDER BY 1"""

MONTHLY_GROWTH = f"""{_W}, g AS (SELECT CAST(month(txn_date) AS INTEGER) AS month, sum(amount) AS t
 FROM fact WHERE {_OK} GROUP BY 1), l AS (SELECT month, t, lag(t) OVER (ORDER BY month) AS p FROM g)
SELECT month, t::DOUBLE AS total_value,
 {ratio_sql(cents_sql('t - p') + ' * 100', cents_sql('p'))} AS mom_growth_pct FROM l ORDER BY month"""

DAILY_MOVING_AVERAGE = f"""{_W}, g AS (SELECT txn_date AS full_date, sum(amount) AS t FROM fact WHERE {_OK} GROUP BY 1),
w AS (SELECT full_date, t, sum(t) OVER (ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ws,
 count(*) OVER (ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS wn FROM g)
SELECT full_date, t::DOUBLE AS daily_total, {ratio_sql(cents_sql('ws'), '100 * wn')} AS moving_avg_7d
FROM w ORDER BY full_date"""

QUARTERLY_BY_TYPE = f"""{_W} SELECT CAST(quarter(txn_date) AS INTEGER) AS quarter, transaction_type,
 sum(amount)::DOUBLE AS total_value FROM fact WHERE {_OK} GROUP BY 1, 2 ORDER BY 1"""

STATUS_SPLIT = _share("status")

DEVICE_SPLIT = _share("device_type")

METHOD_SUCCESS_RATE = f"""{_W} SELECT payment_method, count(*) AS total_txns,
 {pct_sql("count(*) FILTER (WHERE status = 'Success')", 'count(*)')} AS success_rate_pct
FROM fact GROUP BY 1 ORDER BY 3 DESC"""

# Successful count and value per hour of day, reading both clock spellings.
_HOUR = """CASE WHEN regexp_full_match(upper(txn_time), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
 THEN CAST(left(txn_time, 2) AS INTEGER)
 WHEN regexp_full_match(upper(txn_time), '(1[0-2]|0?[1-9]):[0-5][0-9] [AP]M')
 THEN CAST(split_part(txn_time, ':', 1) AS INTEGER) % 12 + CASE WHEN upper(txn_time) LIKE '%PM' THEN 12 ELSE 0 END END"""
PAYMENTS_BY_HOUR = f"""{_W} SELECT {_HOUR} AS hour, count(*) AS txn_count, sum(amount)::DOUBLE AS total_transaction_value
 FROM fact WHERE {_OK} GROUP BY 1"""
