"""Reference SQL (DuckDB dialect) for the measures, used to test them.

Monthly measures group by the year and month of the transaction date; the
time-intelligence measures run over the whole-year calendar of the fact.
"""

from __future__ import annotations

from paystar.plans.star_sql import STAR_CTES

_W = f"WITH {STAR_CTES}"
_OK = "status = 'Success'"
_FAILED = "status = 'Failed'"
_YM = "CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month"


def _monthly(expr: str, name: str) -> str:
    return f"""{_W}, g AS (SELECT {_YM}, {expr} AS {name} FROM fact GROUP BY 1, 2)
SELECT year, month, {name} FROM g WHERE {name} IS NOT NULL"""


_OK_VALUE = f"sum(amount) FILTER (WHERE {_OK})::DOUBLE"
_OK_COUNT = f"nullif(count(*) FILTER (WHERE {_OK}), 0)"

TOTAL_TRANSACTION_VALUE = _monthly(_OK_VALUE, "total_transaction_value")
TOTAL_TRANSACTIONS = _monthly(_OK_COUNT, "total_transactions")
AVERAGE_TICKET_SIZE = _monthly(f"{_OK_VALUE} / {_OK_COUNT}", "average_ticket_size")
SUCCESS_RATE = _monthly(f"(count(*) FILTER (WHERE {_OK}))::DOUBLE / count(*)", "success_rate")
FAILURE_RATE = _monthly(f"(count(*) FILTER (WHERE {_FAILED}))::DOUBLE / count(*)", "failure_rate")
TOTAL_FAILED_VALUE = _monthly(f"sum(amount) FILTER (WHERE {_FAILED})::DOUBLE", "total_failed_value")
TRANSFER_SHARE = _monthly(
    f"coalesce(sum(amount) FILTER (WHERE {_OK} AND transaction_type = 'Transfer'), 0)::DOUBLE / {_OK_VALUE}",
    "transfer_share",
)
EXCEEDS_BALANCE_COUNT = _monthly(
    "nullif(count(*) FILTER (WHERE amount_exceeds_balance = 1), 0)", "exceeds_balance_count"
)
EXCEEDS_BALANCE_RATE = _monthly(
    "nullif(count(*) FILTER (WHERE amount_exceeds_balance = 1), 0)::DOUBLE / count(*)",
    "exceeds_balance_rate",
)
_FOREIGN = "currency IS DISTINCT FROM 'INR'"
FOREIGN_CURRENCY_VALUE = _monthly(
    f"sum(amount) FILTER (WHERE {_FOREIGN})::DOUBLE", "foreign_currency_value"
)
FOREIGN_CURRENCY_SHARE = _monthly(
    f"coalesce(sum(amount) FILTER (WHERE {_FOREIGN}), 0)::DOUBLE / nullif(sum(amount), 0)::DOUBLE",
    "foreign_currency_share",
)

_DAY_OF_WEEK_WEEKEND = "dayofweek(txn_date) IN (0, 6)"
WEEKEND_SPEND = f"""{_W}, g AS (SELECT CAST(year(txn_date) AS INTEGER) AS year,
 sum(amount) FILTER (WHERE {_OK} AND {_DAY_OF_WEEK_WEEKEND})::DOUBLE AS weekend_spend FROM fact GROUP BY 1)
SELECT * FROM g WHERE weekend_spend IS NOT NULL"""
WEEKDAY_SPEND = f"""{_W}, g AS (SELECT CAST(year(txn_date) AS INTEGER) AS year,
 sum(amount) FILTER (WHERE {_OK} AND NOT {_DAY_OF_WEEK_WEEKEND})::DOUBLE AS weekday_spend FROM fact GROUP BY 1)
SELECT * FROM g WHERE weekday_spend IS NOT NULL"""

TOP_PURPOSE_VALUE = f"""{_W}, p AS (SELECT CAST(year(txn_date) AS INTEGER) AS year, purpose, sum(amount) AS v
 FROM fact WHERE {_OK} GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY v DESC) AS rk FROM p)
SELECT year, sum(v)::DOUBLE AS top_purpose_value FROM r WHERE rk = 1 GROUP BY year"""

_FLOWS = f"""{_W}, legs AS (
 SELECT sent_bank_id AS bank_id, amount AS s, NULL AS r FROM fact WHERE {_OK} AND sent_bank_id IS NOT NULL
 UNION ALL
 SELECT received_bank_id, NULL, amount FROM fact WHERE {_OK} AND received_bank_id IS NOT NULL),
flows AS (SELECT b.bank_name, sum(s)::DOUBLE AS value_sent, sum(r)::DOUBLE AS value_received,
 (coalesce(sum(r), 0) - coalesce(sum(s), 0))::DOUBLE AS net_flow
 FROM legs JOIN dim_bank b USING (bank_id) GROUP BY b.bank_name)"""

VALUE_SENT_BY_BANK = f"{_FLOWS} SELECT bank_name, value_sent FROM flows WHERE value_sent IS NOT NULL"
VALUE_RECEIVED_BY_BANK = (
    f"{_FLOWS} SELECT bank_name, value_received FROM flows WHERE value_received IS NOT NULL"
)
BANK_NET_FLOW = f"{_FLOWS} SELECT bank_name, net_flow FROM flows"
FLOW_BY_BANK = f"{_FLOWS} SELECT * FROM flows"


# Successful count and value per (sending bank, receiving bank) pair.
BANK_PAIR_MATRIX = f"""{_W}
SELECT s.bank_name AS sending_bank, r.bank_name AS receiving_bank, count(*) AS txn_count,
 sum(amount)::DOUBLE AS total_transaction_value
 FROM fact f LEFT JOIN dim_bank s ON f.sent_bank_id = s.bank_id LEFT JOIN dim_bank r ON f.received_bank_id = r.bank_id
 WHERE {_OK} GROUP BY f.sent_bank_id, f.received_bank_id, s.bank_name, r.bank_name"""


def _member_rank(col: str, rank: str) -> str:
    return f"""{_W}, t AS (SELECT {col}, coalesce(sum(amount) FILTER (WHERE {_OK}), 0)::DOUBLE AS total_transaction_value
 FROM fact GROUP BY 1)
SELECT {col}, total_transaction_value, CAST(rank() OVER (ORDER BY total_transaction_value DESC) AS INTEGER) AS {rank} FROM t"""


MERCHANT_RANK = _member_rank("merchant_name", "merchant_rank")
CITY_RANK = _member_rank("city", "city_rank")

_DAILY = f"""{_W}, dv AS (SELECT txn_date AS full_date, sum(amount) AS v FROM fact WHERE {_OK} GROUP BY 1),
daily AS (SELECT d.*, dv.v FROM dim_date d LEFT JOIN dv USING (full_date)),
months AS (SELECT year, month, sum(v) AS value, max(full_date) AS month_end FROM daily GROUP BY 1, 2),
monthly AS (SELECT *, lag(value) OVER (ORDER BY year, month) AS prev,
 lag(value, 12) OVER (ORDER BY year, month) AS prior FROM months),
ma AS (SELECT full_date, avg(v::DOUBLE) OVER (ORDER BY full_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS moving_average_7d FROM daily)"""

MTD_VALUE = f"""{_DAILY}, x AS (SELECT full_date, sum(v) OVER (PARTITION BY year, month ORDER BY full_date
 ROWS UNBOUNDED PRECEDING)::DOUBLE AS mtd_value FROM daily) SELECT * FROM x WHERE mtd_value IS NOT NULL"""
QTD_VALUE = f"""{_DAILY}, x AS (SELECT full_date, sum(v) OVER (PARTITION BY year, quarter ORDER BY full_date
 ROWS UNBOUNDED PRECEDING)::DOUBLE AS qtd_value FROM daily) SELECT * FROM x WHERE qtd_value IS NOT NULL"""
MOVING_AVERAGE_7D = f"{_DAILY} SELECT * FROM ma WHERE moving_average_7d IS NOT NULL"
PREVIOUS_MONTH_VALUE = (
    f"{_DAILY} SELECT year, month, prev::DOUBLE AS previous_month_value FROM monthly WHERE prev IS NOT NULL"
)
_MOM = "(coalesce(value, 0) - prev)::DOUBLE / nullif(prev, 0)::DOUBLE"
_YOY = "(coalesce(value, 0) - prior)::DOUBLE / nullif(prior, 0)::DOUBLE"
MOM_GROWTH = f"{_DAILY} SELECT year, month, {_MOM} AS mom_growth FROM monthly WHERE {_MOM} IS NOT NULL"
YOY_GROWTH = f"{_DAILY} SELECT year, month, {_YOY} AS yoy_growth FROM monthly WHERE {_YOY} IS NOT NULL"
FLOW_MOM_GROWTH = f"""{_DAILY} SELECT year, month, value::DOUBLE AS total_transaction_value, {_MOM} AS mom_growth
FROM monthly WHERE value IS NOT NULL OR {_MOM} IS NOT NULL"""
FLOW_MTD_VS_PREVIOUS = f"""{_DAILY} SELECT year, month, value::DOUBLE AS mtd_value, prev::DOUBLE AS previous_month_value
FROM monthly WHERE value IS NOT NULL OR prev IS NOT NULL"""
OVERVIEW_MONTHLY = f"""{_DAILY} SELECT m.year, m.month, m.value::DOUBLE AS total_transaction_value, ma.moving_average_7d
FROM monthly m LEFT JOIN ma ON ma.full_date = m.month_end
WHERE m.value IS NOT NULL OR ma.moving_average_7d IS NOT NULL"""

RECEIVER_BANK_KPIS = f"""{_W} SELECT b.bank_name, sum(amount) FILTER (WHERE {_OK})::DOUBLE AS total_transaction_value,
 nullif(count(*) FILTER (WHERE {_OK}), 0) AS total_transactions,
 (count(*) FILTER (WHERE {_OK}))::DOUBLE / count(*) AS success_rate
FROM fact JOIN dim_bank b ON b.bank_id = fact.received_bank_id GROUP BY 1"""

TRANSFER_VALUE_BY_TYPE_SLICE = f"""{_W} SELECT t.transaction_type,
 (SELECT sum(amount) FILTER (WHERE {_OK} AND transaction_type = 'Transfer') FROM fact)::DOUBLE AS transfer_value
FROM (SELECT DISTINCT transaction_type FROM fact) t"""

STATUS_SLICED_KPIS = f"""{_W}, whole AS (SELECT sum(amount) FILTER (WHERE {_OK})::DOUBLE AS v,
 nullif(count(*) FILTER (WHERE {_OK}), 0) AS n, count(*) FILTER (WHERE {_OK}) AS ok_rows,
 count(*) FILTER (WHERE status = 'Failed') AS failed_rows,
 sum(amount) FILTER (WHERE status = 'Failed')::DOUBLE AS fv FROM fact),
s AS (SELECT status, count(*) AS rows_in_slice FROM fact GROUP BY 1)
SELECT s.status, s.rows_in_slice, whole.v AS total_transaction_value, whole.n AS total_transactions,
 whole.ok_rows::DOUBLE / s.rows_in_slice AS success_rate, whole.failed_rows::DOUBLE / s.rows_in_slice AS failure_rate,
 whole.fv AS total_failed_value FROM s, whole"""

PURPOSE_SHARE_WITHIN_CITY = f"""{_W}, p AS (SELECT city, purpose, sum(amount) AS v FROM fact WHERE {_OK} GROUP BY 1, 2),
c AS (SELECT city, sum(amount) AS cv FROM fact WHERE {_OK} GROUP BY 1)
SELECT p.city, p.purpose, p.v::DOUBLE AS value, c.cv::DOUBLE AS city_value, p.v::DOUBLE / nullif(c.cv, 0)::DOUBLE AS share
FROM p JOIN c ON p.city IS NOT DISTINCT FROM c.city"""

MONTHLY_BANK_SCORECARD = f"""{_W} SELECT {_YM}, b.bank_name,
 sum(amount) FILTER (WHERE {_OK})::DOUBLE AS total_transaction_value,
 nullif(count(*) FILTER (WHERE {_OK}), 0) AS total_transactions,
 (count(*) FILTER (WHERE {_OK}))::DOUBLE / count(*) AS success_rate,
 (count(*) FILTER (WHERE status = 'Failed'))::DOUBLE / count(*) AS failure_rate,
 sum(amount) FILTER (WHERE status = 'Failed')::DOUBLE AS total_failed_value
FROM fact JOIN dim_bank b ON b.bank_id = fact.sent_bank_id GROUP BY 1, 2, 3"""

FAILED_VALUE_SHARE_BY_MONTH = _monthly(
    "(sum(amount) FILTER (WHERE status = 'Failed'))::DOUBLE / sum(amount)::DOUBLE", "failed_value_share"
)

MOBILE_MEASURES_BY_YEAR_AND_PURPOSE = f"""{_W}, m AS (SELECT * FROM fact WHERE device_type = 'Mobile')
SELECT CAST(year(txn_date) AS INTEGER) AS year, purpose,
 sum(amount) FILTER (WHERE {_OK})::DOUBLE AS total_transaction_value,
 nullif(count(*) FILTER (WHERE {_OK}), 0) AS total_transactions,
 sum(amount) FILTER (WHERE {_OK})::DOUBLE / nullif(count(*) FILTER (WHERE {_OK}), 0) AS average_ticket_size,
 (count(*) FILTER (WHERE {_OK}))::DOUBLE / count(*) AS success_rate,
 (count(*) FILTER (WHERE {_FAILED}))::DOUBLE / count(*) AS failure_rate
FROM m GROUP BY 1, 2"""

MERCHANT_RANKS_BY_DEVICE = f"""{_W}, p AS (SELECT device_type, merchant_name, sum(amount) AS v,
 sum(sum(amount)) OVER (PARTITION BY merchant_name) AS w FROM fact WHERE {_OK} GROUP BY 1, 2),
o AS (SELECT merchant_name, rank() OVER (ORDER BY any_value(w) DESC) AS r FROM p GROUP BY merchant_name)
SELECT device_type, p.merchant_name, v::DOUBLE AS total_transaction_value,
 rank() OVER (PARTITION BY device_type ORDER BY v DESC) AS device_rank, r AS overall_rank
FROM p JOIN o ON p.merchant_name IS NOT DISTINCT FROM o.merchant_name"""

# Every city beside every calendar month, each measure straight from its definition.
MONTHLY_CITY_SCORECARD = f"""{_W}, ok AS (SELECT city, txn_date AS d, purpose, amount FROM fact WHERE {_OK}),
months AS (SELECT year, month, min(full_date) AS m, max(full_date) AS e FROM dim_date GROUP BY 1, 2),
totals AS (SELECT city, date_trunc('month', d) AS m, sum(amount) AS v FROM ok GROUP BY 1, 2),
grid AS (SELECT months.*, city FROM months, (SELECT DISTINCT city FROM fact)),
leaders AS (SELECT city, m, sum(v) AS top FROM (
  SELECT city, date_trunc('month', d) AS m, purpose, sum(amount) AS v FROM ok GROUP BY 1, 2, 3
  QUALIFY rank() OVER (PARTITION BY city, m ORDER BY v DESC) = 1) GROUP BY 1, 2),
weeks AS (SELECT city, e, avg(v) AS average FROM (SELECT city, d, sum(amount)::DOUBLE AS v FROM ok GROUP BY 1, 2)
  JOIN months ON d BETWEEN e - 6 AND e GROUP BY 1, 2),
quarters AS (SELECT g.city, g.m, sum(t.v) AS v FROM grid g JOIN totals t ON t.city IS NOT DISTINCT FROM g.city
  AND t.m BETWEEN date_trunc('quarter', g.m) AND g.m GROUP BY 1, 2),
x AS (SELECT g.year, g.month, g.city, t.v, p.v AS prev, y.v AS prior, q.v AS quarter, average, top FROM grid g
 LEFT JOIN totals t ON t.city IS NOT DISTINCT FROM g.city AND t.m = g.m
 LEFT JOIN totals p ON p.city IS NOT DISTINCT FROM g.city AND p.m = g.m - INTERVAL 1 MONTH
 LEFT JOIN totals y ON y.city IS NOT DISTINCT FROM g.city AND y.m = g.m - INTERVAL 1 YEAR
 LEFT JOIN quarters q ON q.city IS NOT DISTINCT FROM g.city AND q.m = g.m
 LEFT JOIN weeks w ON w.city IS NOT DISTINCT FROM g.city AND w.e = g.e
 LEFT JOIN leaders l ON l.city IS NOT DISTINCT FROM g.city AND l.m = g.m)
SELECT year, month, city, v::DOUBLE AS total_transaction_value, prev::DOUBLE AS previous_month_value,
 (coalesce(v, 0) - prev)::DOUBLE / nullif(prev, 0)::DOUBLE AS mom_growth,
 (coalesce(v, 0) - prior)::DOUBLE / nullif(prior, 0)::DOUBLE AS yoy_growth,
 quarter::DOUBLE AS qtd_value, average AS moving_average_7d, top::DOUBLE AS top_purpose_value,
 rank() OVER (PARTITION BY year, month ORDER BY coalesce(v, 0) DESC) AS city_rank
FROM x QUALIFY coalesce(v, prev, (coalesce(v, 0) - prior) / nullif(prior, 0), quarter, average, top) IS NOT NULL"""
