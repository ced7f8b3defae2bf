"""Reference SQL (DuckDB dialect) for the drill-down, bank, merchant and customer jobs, used to test them."""

from __future__ import annotations

from paystar.plans.spellings import COLUMNS
from paystar.plans.star_sql import STAR_CTES

_W = f"WITH {STAR_CTES}"
_YM = "CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month"
_IN = "txn_date BETWEEN first AND last"
_PAID = "sum(amount) FILTER (WHERE status = 'Success' AND txn_date BETWEEN {} AND {})::DOUBLE"
_VALUE = _PAID.format("first", "last")
_PREVIOUS = _PAID.format("date_trunc('month', first) - INTERVAL 1 MONTH", "date_trunc('month', first) - INTERVAL 1 DAY")
_PRIOR = _PAID.format(
    "first - INTERVAL 1 YEAR", "CASE WHEN level = 'day' THEN first - INTERVAL 1 YEAR ELSE last + INTERVAL 1 DAY - INTERVAL 1 YEAR - INTERVAL 1 DAY END"
)


def _growth(base: str) -> str:
    return f"(coalesce(total_transaction_value, 0) - {base}) / nullif({base}, 0)"


MEASURE_DRILLDOWN = f"""{_W},
periods AS (
  SELECT level, date_trunc(level, full_date)::DATE AS first, max(full_date) AS last
  FROM dim_date, (SELECT unnest(['day', 'month', 'quarter', 'year']) AS level) GROUP BY 1, 2
),
purposes AS (SELECT DISTINCT purpose AS member FROM fact),
sums AS (
  SELECT level, first AS period_start, member AS purpose, {_VALUE} AS total_transaction_value,
    nullif(count(*) FILTER (WHERE status = 'Success' AND {_IN}), 0) AS total_transactions,
    nullif(count(*) FILTER (WHERE {_IN}), 0) AS n,
    count(*) FILTER (WHERE status = 'Success' AND {_IN}) AS n_ok, count(*) FILTER (WHERE status = 'Failed' AND {_IN}) AS n_failed,
    sum(amount) FILTER (WHERE status = 'Failed' AND {_IN})::DOUBLE AS total_failed_value,
    {_PAID.format("date_trunc('month', last)", "last")} AS mtd_value, {_PREVIOUS} AS previous_month_value,
    {_PAID.format("date_trunc('quarter', last)", "last")} AS qtd_value, {_PRIOR} AS prior,
    {_PAID.format("last - INTERVAL 6 DAY", "last")}
      / count(DISTINCT txn_date) FILTER (WHERE status = 'Success' AND txn_date BETWEEN last - INTERVAL 6 DAY AND last) AS moving_average_7d,
    sum(amount) FILTER (WHERE status = 'Success' AND {_IN} AND dayofweek(txn_date) IN (0, 6))::DOUBLE AS weekend_spend,
    sum(amount) FILTER (WHERE status = 'Success' AND {_IN} AND dayofweek(txn_date) NOT IN (0, 6))::DOUBLE AS weekday_spend,
    coalesce(sum(amount) FILTER (WHERE status = 'Success' AND {_IN} AND transaction_type = 'Transfer'), 0)::DOUBLE AS transfers,
    nullif(count(*) FILTER (WHERE {_IN} AND amount_exceeds_balance = 1), 0) AS exceeds_balance_count,
    sum(amount) FILTER (WHERE {_IN} AND currency IS DISTINCT FROM 'INR')::DOUBLE AS foreign_currency_value,
    sum(amount) FILTER (WHERE {_IN})::DOUBLE AS everything
  FROM periods, purposes JOIN fact ON purpose IS NOT DISTINCT FROM member GROUP BY level, first, last, member
),
tops AS (
  SELECT level, period_start, sum(total_transaction_value) AS top_purpose_value FROM sums s
  WHERE total_transaction_value = (SELECT max(total_transaction_value) FROM sums t WHERE t.level = s.level AND t.period_start = s.period_start)
  GROUP BY 1, 2
)
SELECT level, period_start, purpose, total_transaction_value, total_transactions,
  total_transaction_value / total_transactions AS average_ticket_size, n_ok / n AS success_rate, n_failed / n AS failure_rate,
  total_failed_value, mtd_value, previous_month_value, {_growth('previous_month_value')} AS mom_growth, qtd_value,
  {_growth('prior')} AS yoy_growth, moving_average_7d, weekend_spend, weekday_spend, top_purpose_value,
  transfers / nullif(total_transaction_value, 0) AS transfer_share, exceeds_balance_count,
  exceeds_balance_count / n AS exceeds_balance_rate, foreign_currency_value,
  coalesce(foreign_currency_value, 0) / nullif(everything, 0) AS foreign_currency_share
FROM sums LEFT JOIN tops USING (level, period_start)
WHERE coalesce(n, mtd_value, previous_month_value, qtd_value, moving_average_7d, {_growth('prior')}) IS NOT NULL"""

_LEGS = """legs AS (
  SELECT bank_name, purpose, status, amount, 'sent' AS role FROM fact JOIN dim_bank ON sent_bank_id = bank_id
  UNION ALL SELECT bank_name, purpose, status, amount, 'received' FROM fact JOIN dim_bank ON received_bank_id = bank_id
)"""


def _in_role(role: str, status: str) -> str:
    return f"sum(amount) FILTER (WHERE role = '{role}' AND status = '{status}')"


def _rate(role: str) -> str:
    return f"count(*) FILTER (WHERE role = '{role}' AND status = 'Success') / nullif(count(*) FILTER (WHERE role = '{role}'), 0)"


BANK_PURPOSE_FLOW = f"""{_W}, {_LEGS}
SELECT bank_name, purpose, {_in_role('sent', 'Success')}::DOUBLE AS value_sent, {_in_role('received', 'Success')}::DOUBLE AS value_received,
  CASE WHEN count(*) FILTER (WHERE status = 'Success') > 0
    THEN (coalesce({_in_role('received', 'Success')}, 0) - coalesce({_in_role('sent', 'Success')}, 0))::DOUBLE END AS net_flow,
  {_rate('sent')} AS sent_success_rate, {_rate('received')} AS received_success_rate,
  {_in_role('sent', 'Failed')}::DOUBLE AS failed_value_sent, {_in_role('received', 'Failed')}::DOUBLE AS failed_value_received
FROM legs GROUP BY 1, 2"""

MERCHANT_LEAGUE_TABLE = f"""{_W},
totals AS (SELECT {_YM}, merchant_name, sum(amount) AS v FROM fact WHERE status = 'Success' GROUP BY ALL),
league AS (
  SELECT *, rank() OVER (PARTITION BY year, month ORDER BY v DESC)::INTEGER AS merchant_rank,
    sum(v) OVER (PARTITION BY year, month ORDER BY v DESC) / nullif(sum(v) OVER (PARTITION BY year, month), 0) AS cumulative_share
  FROM totals
)
SELECT a.year, a.month, a.merchant_name, a.v::DOUBLE AS total_transaction_value, a.merchant_rank, b.merchant_rank AS previous_rank,
  a.cumulative_share::DOUBLE AS cumulative_share
FROM league a LEFT JOIN league b
  ON a.merchant_name IS NOT DISTINCT FROM b.merchant_name AND a.year * 12 + a.month = b.year * 12 + b.month + 1"""

LEADING_MERCHANTS_BY_CITY = f"""{_W},
members AS (SELECT city, merchant_name, sum(amount) FILTER (WHERE status = 'Success') AS v FROM fact GROUP BY 1, 2),
grouped AS (
  SELECT *, CASE WHEN v IS NOT NULL AND rank() OVER (PARTITION BY city ORDER BY v DESC NULLS LAST) <= 3 THEN 'leading' ELSE 'others' END AS merchant_group
  FROM members
),
sums AS (
  SELECT f.city, merchant_group, count(DISTINCT coalesce('=' || f.merchant_name, '')) AS merchants,
    sum(amount) FILTER (WHERE status = 'Success') AS v, nullif(count(*) FILTER (WHERE status = 'Success'), 0) AS n,
    count(*) FILTER (WHERE status = 'Success') / count(*) AS success_rate, sum(amount) FILTER (WHERE status = 'Failed')::DOUBLE AS total_failed_value
  FROM fact f JOIN grouped g ON f.city IS NOT DISTINCT FROM g.city AND f.merchant_name IS NOT DISTINCT FROM g.merchant_name GROUP BY 1, 2
)
SELECT city, merchant_group, merchants, v::DOUBLE AS total_transaction_value, n AS total_transactions, v::DOUBLE / n AS average_ticket_size,
  success_rate, total_failed_value, coalesce(v, 0)::DOUBLE / nullif(sum(v) OVER (PARTITION BY city), 0)::DOUBLE AS value_share
FROM sums"""

SEGMENT_SPENDING = f"""{_W},
changes AS (SELECT CustomerAccountNumber AS account, ValidFrom AS day, min(Segment) AS segment FROM customer_segments GROUP BY 1, 2),
paid AS (
  SELECT f.*, (SELECT arg_max(struct_pack(s := c.segment), c.day) FROM changes c WHERE c.account = f.customer_account_number AND c.day <= f.txn_date).s AS segment
  FROM fact f WHERE status = 'Success'
)
SELECT segment, purpose, count(DISTINCT customer_account_number) AS active_accounts, count(*) AS total_transactions,
  sum(amount)::DOUBLE AS total_transaction_value, sum(amount)::DOUBLE / count(*) AS average_ticket_size,
  sum(amount) FILTER (WHERE dayofweek(txn_date) IN (0, 6))::DOUBLE AS weekend_spend
FROM paid GROUP BY 1, 2"""

FAILED_VALUE_RECOVERY = f"""{_W},
timed AS (
  SELECT *, txn_date + CASE WHEN regexp_full_match(txn_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN txn_time::TIME
    WHEN regexp_full_match(upper(txn_time), '(1[0-2]|0?[1-9]):[0-5][0-9] [AP]M') THEN strptime(upper(txn_time), '%I:%M %p')::TIME END AS moment
  FROM fact
),
failed AS (
  SELECT {_YM}, amount, EXISTS (
    SELECT 1 FROM timed s WHERE s.status = 'Success' AND s.customer_account_number = f.customer_account_number
      AND s.merchant_name = f.merchant_name AND s.moment > f.moment AND s.moment <= f.moment + INTERVAL 168 HOUR
  ) AS good FROM timed f WHERE status = 'Failed'
)
SELECT year, month, count(*) AS failed_transactions, sum(amount) AS failed_value, count(*) FILTER (WHERE good) AS recovered_transactions,
  coalesce(sum(amount) FILTER (WHERE good), 0) AS recovered_value,
  coalesce(sum(amount) FILTER (WHERE good), 0)::DOUBLE / nullif(sum(amount), 0)::DOUBLE AS recovery_rate
FROM failed GROUP BY 1, 2"""

BANK_EXTRACTS = f"""{_W},
named AS (
  SELECT f.*, s.bank_name AS sender, r.bank_name AS receiver
  FROM fact f LEFT JOIN dim_bank s ON sent_bank_id = s.bank_id LEFT JOIN dim_bank r ON received_bank_id = r.bank_id
)
SELECT sender AS bank_name, transaction_id, CASE WHEN sender = receiver THEN 'internal' ELSE 'sent' END AS direction,
  receiver AS other_bank, txn_date AS full_date, txn_time, amount, currency, status FROM named WHERE sender IS NOT NULL
UNION ALL
SELECT receiver, transaction_id, 'received', sender, txn_date, txn_time, amount, currency, status
FROM named WHERE receiver IS NOT NULL AND sender IS DISTINCT FROM receiver"""

_UNPIVOTED = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM payment_export" for c in COLUMNS)
SPELLING_VARIANTS = f"""WITH counts AS (SELECT column_name, value, count(*) AS n FROM ({_UNPIVOTED}) WHERE value IS NOT NULL GROUP BY 1, 2),
keyed AS (SELECT *, trim(regexp_replace(strip_accents(lower(value)), '\\s+', ' ', 'g')) AS k FROM counts)
SELECT column_name, value, n AS count, first_value(value) OVER (PARTITION BY column_name, k ORDER BY n DESC, value) AS main_value
FROM keyed WHERE k <> '' QUALIFY count(*) OVER (PARTITION BY column_name, k) > 1"""
