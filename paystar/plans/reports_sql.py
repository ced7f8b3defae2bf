"""Reference SQL (DuckDB dialect) for the dashboard report tables, used to test them."""

from __future__ import annotations

from paystar.operators.measures_sql import (
    FLOW_BY_BANK,
    FLOW_MOM_GROWTH,
    FLOW_MTD_VS_PREVIOUS,
    OVERVIEW_MONTHLY,
)
from paystar.plans.star_sql import STAR_CTES

_W = f"WITH {STAR_CTES}"
_OK = "status = 'Success'"
_BAND = (
    "CASE WHEN customer_age < 30 THEN '20-29' WHEN customer_age < 40 THEN '30-39' "
    "WHEN customer_age < 50 THEN '40-49' ELSE '50-59' END"
)

OVERVIEW_KPIS = f"""{_W} SELECT sum(amount) FILTER (WHERE {_OK})::DOUBLE AS total_transaction_value,
 nullif(count(*) FILTER (WHERE {_OK}), 0) AS total_transactions,
 (count(*) FILTER (WHERE {_OK}))::DOUBLE / nullif(count(*), 0) AS success_rate,
 sum(amount) FILTER (WHERE {_OK})::DOUBLE / nullif(count(*) FILTER (WHERE {_OK}), 0) AS average_ticket_size,
 sum(amount) FILTER (WHERE status = 'Failed')::DOUBLE AS total_failed_value FROM fact"""

OVERVIEW_BY_TYPE = f"""{_W}, g AS (SELECT transaction_type, sum(amount) AS v FROM fact WHERE {_OK} GROUP BY 1)
SELECT transaction_type, v::DOUBLE AS total_transaction_value, v::DOUBLE / (SELECT sum(v) FROM g)::DOUBLE AS value_share FROM g"""

OVERVIEW_BY_CITY = f"""{_W} SELECT city, sum(amount)::DOUBLE AS total_transaction_value FROM fact WHERE {_OK} GROUP BY 1"""

SPENDING_BY_PURPOSE = f"""{_W} SELECT purpose, sum(amount)::DOUBLE AS total_transaction_value FROM fact WHERE {_OK} GROUP BY 1"""

SPENDING_MERCHANT_TABLE = f"""{_W}, g AS (SELECT merchant_name, nullif(count(*) FILTER (WHERE {_OK}), 0) AS total_transactions,
 sum(amount) FILTER (WHERE {_OK})::DOUBLE AS total_transaction_value FROM fact GROUP BY 1)
SELECT merchant_name, total_transactions, total_transaction_value,
 total_transaction_value / total_transactions AS average_ticket_size,
 CAST(rank() OVER (ORDER BY coalesce(total_transaction_value, 0) DESC) AS INTEGER) AS merchant_rank FROM g"""

SPENDING_DAY_TYPE = f"""{_W} SELECT CASE WHEN dayofweek(txn_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
 avg(amount::DOUBLE) AS average_ticket_size FROM fact WHERE {_OK} GROUP BY 1"""

SPENDING_AGE_GENDER_MATRIX = f"""{_W} SELECT {_BAND} AS age_group,
 avg(amount::DOUBLE) FILTER (WHERE gender = 'Female') AS "Female",
 avg(amount::DOUBLE) FILTER (WHERE gender = 'Male') AS "Male",
 avg(amount::DOUBLE) FILTER (WHERE gender = 'Other') AS "Other"
FROM fact WHERE {_OK} GROUP BY 1"""

QUALITY_KPIS = f"""{_W} SELECT nullif(count(*) FILTER (WHERE amount_exceeds_balance = 1), 0) AS exceeds_balance_count,
 nullif(count(*) FILTER (WHERE amount_exceeds_balance = 1), 0)::DOUBLE / count(*) AS exceeds_balance_rate,
 coalesce(sum(amount) FILTER (WHERE currency IS DISTINCT FROM 'INR'), 0)::DOUBLE / nullif(sum(amount), 0)::DOUBLE AS foreign_currency_share,
 (count(*) FILTER (WHERE status = 'Failed'))::DOUBLE / nullif(count(*), 0) AS failure_rate FROM fact"""

QUALITY_BREACH_TABLE = f"""{_W} SELECT transaction_id, txn_time, amount::DOUBLE AS amount,
 remaining_balance::DOUBLE AS remaining_balance, (amount - remaining_balance)::DOUBLE AS excess, purpose, status
FROM fact WHERE amount_exceeds_balance = 1 ORDER BY amount - remaining_balance DESC, transaction_id"""

QUALITY_BANK_FAILURES = f"""{_W} SELECT b.bank_name, (count(*) FILTER (WHERE status = 'Failed'))::DOUBLE / count(*) AS failure_rate
FROM fact JOIN dim_bank b ON b.bank_id = fact.sent_bank_id GROUP BY 1"""

QUALITY_BY_CURRENCY = f"""{_W} SELECT currency, sum(amount)::DOUBLE AS total_transaction_value,
 currency IS DISTINCT FROM 'INR' AS is_foreign FROM fact WHERE {_OK} GROUP BY 1"""

FLOW_QUARTERLY_BY_TYPE = f"""{_W} SELECT CAST(year(txn_date) AS INTEGER) AS year, CAST(quarter(txn_date) AS INTEGER) AS quarter,
 transaction_type, sum(amount)::DOUBLE AS total_transaction_value FROM fact WHERE {_OK} GROUP BY 1, 2, 3"""

__all__ = [
    "FLOW_BY_BANK",
    "FLOW_MOM_GROWTH",
    "FLOW_MTD_VS_PREVIOUS",
    "OVERVIEW_MONTHLY",
]

CARDS_BY_CITY = f"""{_W} SELECT city, sum(amount) FILTER (WHERE {_OK})::DOUBLE AS total_transaction_value,
 nullif(count(*) FILTER (WHERE {_OK}), 0) AS total_transactions, (count(*) FILTER (WHERE {_OK}))::DOUBLE / count(*) AS success_rate,
 sum(amount) FILTER (WHERE {_OK})::DOUBLE / nullif(count(*) FILTER (WHERE {_OK}), 0) AS average_ticket_size,
 sum(amount) FILTER (WHERE status = 'Failed')::DOUBLE AS total_failed_value,
 nullif(count(*) FILTER (WHERE amount_exceeds_balance = 1), 0) AS exceeds_balance_count,
 nullif(count(*) FILTER (WHERE amount_exceeds_balance = 1), 0)::DOUBLE / count(*) AS exceeds_balance_rate,
 coalesce(sum(amount) FILTER (WHERE currency IS DISTINCT FROM 'INR'), 0)::DOUBLE / nullif(sum(amount), 0)::DOUBLE AS foreign_currency_share,
 (count(*) FILTER (WHERE status = 'Failed'))::DOUBLE / count(*) AS failure_rate FROM fact GROUP BY 1"""
