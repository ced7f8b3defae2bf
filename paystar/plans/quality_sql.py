"""Reference SQL (DuckDB dialect) for the data-quality checks, used to test them."""

from __future__ import annotations

from paystar.plans.star_sql import EXPORT_DATE, QUARANTINED_ROWS, STAR_CTES, clean

_W = f"WITH {STAR_CTES}"

_EXPORT_COLUMNS = (
    "TransactionID TransactionDate Amount BankNameSent BankNameReceived RemainingBalance City Gender "
    "TransactionType Status TransactionTime DeviceType PaymentMethod MerchantName Purpose CustomerAge "
    "PaymentMode Currency CustomerAccountNumber MerchantAccountNumber ExportFile ExportedAt"
).split()

PROFILED_COLUMNS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS \"distinct\", count(DISTINCT {c}) = count({c}) AS is_unique FROM payment_export"
    for c in _EXPORT_COLUMNS
)

AMOUNT_HISTOGRAM = f"""{_W}, s AS (SELECT min(amount) AS lo, max(amount) AS hi, count(*) AS n FROM fact),
b AS (SELECT CASE WHEN s.hi > s.lo THEN CAST((CAST(f.amount * 100 AS HUGEINT) - CAST(s.lo * 100 AS HUGEINT)) * 10
 // (CAST(s.hi * 100 AS HUGEINT) - CAST(s.lo * 100 AS HUGEINT)) AS INTEGER) + 1 ELSE 1 END AS bin FROM fact f, s),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin),
g AS (SELECT unnest(CASE WHEN hi > lo THEN range(1, 12) ELSE [1] END) AS bin FROM s WHERE n > 0)
SELECT CAST(g.bin AS INTEGER) AS bin, s.lo::DOUBLE + (g.bin - 1) * ((s.hi - s.lo)::DOUBLE / 10) AS lower,
 s.lo::DOUBLE + (g.bin - 1) * ((s.hi - s.lo)::DOUBLE / 10) + (s.hi - s.lo)::DOUBLE / 10 AS upper,
 coalesce(c.cnt, 0) AS count, coalesce(c.cnt, 0)::DOUBLE / s.n AS share
FROM g CROSS JOIN s LEFT JOIN c USING (bin)"""

_CATS = "city gender transaction_type status device_type payment_method merchant_name purpose payment_mode currency".split()
CATEGORY_BALANCE = (
    f"{_W}, u AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM fact" for c in _CATS)
    + """), g AS (SELECT column_name, value, count(*) AS n FROM u GROUP BY 1, 2)
SELECT column_name, value, n::DOUBLE / sum(n) OVER (PARTITION BY column_name) AS share,
 1.0 / count(*) OVER (PARTITION BY column_name) AS even_share FROM g"""
)

DUPLICATE_KEYS = """SELECT TransactionID AS transaction_id, count(*) AS count FROM payment_export
GROUP BY 1 HAVING count(*) >= 2 OR TransactionID IS NULL"""

# Delivered rows and distinct ids per export delay in days.
LATE_ARRIVAL_PROFILE = f"""WITH d AS (
 SELECT datediff('day', {EXPORT_DATE}, CAST(ExportedAt AS DATE)) AS delay_days, {clean('TransactionID')} AS id
 FROM payment_export)
SELECT delay_days, count(*) AS row_count, count(DISTINCT id) AS transaction_count FROM d GROUP BY 1"""

ORPHAN_KEYS = f"""{_W}
SELECT 'date' AS relationship, date_id AS key, count(*) AS count FROM fact
 WHERE date_id NOT IN (SELECT date_id FROM calendar_days) GROUP BY 2
UNION ALL
SELECT 'sender', sent_bank_id, count(*) FROM fact WHERE sent_bank_id IS NOT NULL
 AND sent_bank_id NOT IN (SELECT bank_id FROM bank_list) GROUP BY 2
UNION ALL
SELECT 'receiver', received_bank_id, count(*) FROM fact WHERE received_bank_id IS NOT NULL
 AND received_bank_id NOT IN (SELECT bank_id FROM bank_list) GROUP BY 2"""

CALENDAR_GAPS = """SELECT CAST(d AS DATE) AS missing_date FROM (
 SELECT unnest(generate_series(make_date(CAST(min(date_id) // 10000 AS INTEGER), 1, 1),
  make_date(CAST(max(date_id) // 10000 AS INTEGER), 12, 31), INTERVAL 1 DAY)) AS d FROM calendar_days)
WHERE CAST(strftime(d, '%Y%m%d') AS INTEGER) NOT IN (SELECT date_id FROM calendar_days)"""

_DOMAIN_COLUMNS = "TransactionType Status DeviceType PaymentMethod Purpose PaymentMode Currency Gender".split()
DOMAIN_VIOLATIONS = (
    "WITH u AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM payment_export" for c in _DOMAIN_COLUMNS)
    + """)
SELECT column_name, value, count(*) AS count FROM u
WHERE value IS NOT NULL AND column_name IN (SELECT column_name FROM value_domains)
 AND NOT EXISTS (SELECT 1 FROM value_domains d WHERE d.column_name = u.column_name AND d.allowed_value = u.value)
GROUP BY 1, 2"""
)

CALENDAR_DIMENSION_AS_DELIVERED = """SELECT date_id,
 CASE WHEN regexp_full_match(left(full_date, 10), '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(left(full_date, 10), '%Y-%m-%d')::DATE END AS full_date,
 year, quarter, month, month_name, day, day_name, is_weekend FROM calendar_days"""

QUALITY_GATE = f"""
SELECT 'duplicate_keys' AS check_name, count(*) AS findings, coalesce(sum(count), 0) AS affected_rows, count(*) = 0 AS passed FROM ({DUPLICATE_KEYS})
UNION ALL SELECT 'orphan_keys', count(*), coalesce(sum(count), 0), count(*) = 0 FROM ({ORPHAN_KEYS})
UNION ALL SELECT 'calendar_gaps', count(*), count(*), count(*) = 0 FROM ({CALENDAR_GAPS})
UNION ALL SELECT 'domain_violations', count(*), coalesce(sum(count), 0), count(*) = 0 FROM ({DOMAIN_VIOLATIONS})
UNION ALL SELECT 'quarantine_rows', count(*), count(*), count(*) = 0 FROM ({QUARANTINED_ROWS})"""
