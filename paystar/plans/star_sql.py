"""Reference SQL (DuckDB dialect) for the star build, used to test the Spark jobs.

Every statement runs over the input tables registered as views under their own
names (``payment_export``, ``bank_list``, ``value_domains``, ``calendar_days``).
``STAR_CTES`` is a chain of common table expressions that other reference queries
put behind ``WITH``; it defines ``fact``, ``dim_bank`` and ``dim_date``.
"""

from __future__ import annotations


def clean(col: str) -> str:
    """SQL text of the export cleaning rule applied to one column."""
    return f"nullif(trim(regexp_replace({col}, '\\s+', ' ', 'g')), '')"


def _spelled(raw: str) -> str:
    return (
        "coalesce((SELECT any_value(d.allowed_value) FROM value_domains d "
        f"WHERE d.column_name = '{raw}' AND lower(d.allowed_value) = lower({clean(raw)})), "
        f"{clean(raw)})"
    )


_RAW = (
    "TransactionID, TransactionDate, Amount, BankNameSent, BankNameReceived, RemainingBalance, "
    "City, Gender, TransactionType, Status, TransactionTime, DeviceType, PaymentMethod, "
    "MerchantName, Purpose, CustomerAge, PaymentMode, Currency, CustomerAccountNumber, "
    "MerchantAccountNumber, ExportFile, ExportedAt"
)
_VERSION_ORDER = "ExportedAt DESC, " + ", ".join(
    f"{c.strip()} DESC NULLS LAST" for c in _RAW.split(",")
)

EXPORT_DATE = (
    "CASE WHEN regexp_full_match({d}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( 00:00:00)?') "
    "THEN try_strptime(left({d}, 10), '%Y-%m-%d')::DATE "
    "WHEN regexp_full_match({d}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') "
    "THEN try_strptime({d}, '%d/%m/%Y')::DATE END"
).format(d=clean("TransactionDate"))

# Newest valid version of each transaction, typed, with bank names as text.
VERSIONS_CTES = f"""
raw_distinct AS (SELECT DISTINCT {_RAW} FROM payment_export),
ranked AS (
  SELECT *, {clean('TransactionID')} AS _id,
         row_number() OVER (PARTITION BY {clean('TransactionID')} ORDER BY {_VERSION_ORDER}) AS _rn
  FROM raw_distinct WHERE {clean('TransactionID')} IS NOT NULL
),
conformed AS (
  SELECT _id AS transaction_id,
         {EXPORT_DATE} AS txn_date,
         {clean('TransactionTime')} AS txn_time,
         CAST(Amount AS DECIMAL(18,2)) AS amount,
         CAST(RemainingBalance AS DECIMAL(18,2)) AS remaining_balance,
         {clean('BankNameSent')} AS sent_name,
         {clean('BankNameReceived')} AS received_name,
         {clean('City')} AS city,
         {_spelled('Gender')} AS gender,
         {_spelled('TransactionType')} AS transaction_type,
         {_spelled('Status')} AS status,
         {_spelled('DeviceType')} AS device_type,
         {_spelled('PaymentMethod')} AS payment_method,
         {clean('MerchantName')} AS merchant_name,
         {_spelled('Purpose')} AS purpose,
         CustomerAge AS customer_age,
         {_spelled('PaymentMode')} AS payment_mode,
         upper({clean('Currency')}) AS currency,
         CustomerAccountNumber AS customer_account_number,
         MerchantAccountNumber AS merchant_account_number,
         Amount AS raw_amount, ExportFile AS export_file, ExportedAt AS exported_at, _rn
  FROM ranked
),
judged AS (
  SELECT *, CASE WHEN _rn > 1 THEN 'superseded'
                 WHEN txn_date IS NULL THEN 'bad_date'
                 WHEN raw_amount IS NULL OR raw_amount < 0 THEN 'bad_amount'
                 WHEN status IS NULL THEN 'missing_status' END AS reason
  FROM conformed
),
valid AS (SELECT * FROM judged WHERE reason IS NULL)"""

STAR_CTES = (
    VERSIONS_CTES
    + f""",
pub AS (SELECT bank_id, bank_name, lower({clean('bank_name')}) AS k FROM bank_list),
seen AS (
  SELECT spelling, count(*) AS n FROM (
    SELECT sent_name AS spelling FROM valid UNION ALL SELECT received_name FROM valid
  ) WHERE spelling IS NOT NULL GROUP BY spelling
),
best AS (
  SELECT k, spelling FROM (
    SELECT lower(spelling) AS k, spelling,
           row_number() OVER (PARTITION BY lower(spelling) ORDER BY n DESC, spelling) AS r
    FROM seen
  ) WHERE r = 1 AND k NOT IN (SELECT k FROM pub)
),
dim_bank_keyed AS (
  SELECT bank_id, bank_name, k FROM pub
  UNION ALL
  SELECT CAST((SELECT coalesce(max(bank_id), 0) FROM pub) + row_number() OVER (ORDER BY k) AS INTEGER),
         spelling, k FROM best
),
dim_bank AS (SELECT bank_id, bank_name FROM dim_bank_keyed),
fact AS (
  SELECT v.transaction_id,
         CAST(strftime(v.txn_date, '%Y%m%d') AS INTEGER) AS date_id,
         v.txn_time, v.amount, v.remaining_balance,
         s.bank_id AS sent_bank_id, r.bank_id AS received_bank_id,
         v.city, v.gender, v.transaction_type, v.status, v.device_type, v.payment_method,
         v.merchant_name, v.purpose, v.customer_age, v.payment_mode, v.currency,
         v.customer_account_number, v.merchant_account_number,
         CASE WHEN v.remaining_balance IS NOT NULL AND v.amount > v.remaining_balance
              THEN 1 ELSE 0 END AS amount_exceeds_balance,
         v.txn_date
  FROM valid v
  LEFT JOIN dim_bank_keyed s ON lower(v.sent_name) = s.k
  LEFT JOIN dim_bank_keyed r ON lower(v.received_name) = r.k
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, strftime(d, '%b') AS month_name,
         CAST(day(d) AS INTEGER) AS day, strftime(d, '%a') AS day_name,
         CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
  FROM (
    SELECT unnest(generate_series(make_date(year(min(txn_date)), 1, 1),
                                  make_date(year(max(txn_date)), 12, 31),
                                  INTERVAL 1 DAY)) AS d
    FROM fact
  )
)"""
)

_FACT_COLUMNS = (
    "transaction_id, date_id, txn_time, amount, remaining_balance, sent_bank_id, "
    "received_bank_id, city, gender, transaction_type, status, device_type, payment_method, "
    "merchant_name, purpose, customer_age, payment_mode, currency, customer_account_number, "
    "merchant_account_number, amount_exceeds_balance"
)

TRANSACTION_FACT = f"WITH {STAR_CTES} SELECT {_FACT_COLUMNS} FROM fact"

BANK_DIMENSION = f"WITH {STAR_CTES} SELECT bank_id, bank_name FROM dim_bank"

WHOLE_YEAR_CALENDAR = f"WITH {STAR_CTES} SELECT * FROM dim_date"

QUARANTINED_ROWS = f"""WITH {VERSIONS_CTES}
SELECT CAST(NULL AS VARCHAR) AS transaction_id, ExportFile AS export_file,
       ExportedAt AS exported_at, 'missing_id' AS reason
FROM raw_distinct WHERE {clean('TransactionID')} IS NULL
UNION ALL
SELECT transaction_id, export_file, exported_at, reason FROM judged WHERE reason IS NOT NULL"""


def cents_sql(x: str) -> str:
    """SQL text: an exact money value as whole cents."""
    return f"CAST(({x}) * 100 AS HUGEINT)"


def ratio_sql(num: str, den: str) -> str:
    """SQL text: round(num / den, 2), halves away from zero, for whole-number inputs."""
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (
        f"CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
        f"((2 * abs({n}) * 100 + abs({d})) // (2 * abs({d}))) / 100.0 END"
    )


def pct_sql(part: str, whole: str) -> str:
    """SQL text: 100 * part / whole rounded to two decimals, halves away from zero."""
    return ratio_sql(f"100 * ({part})", whole)


def mean_sql(total: str, count: str) -> str:
    """SQL text: a money mean rounded to cents from the exact cent sum."""
    return ratio_sql(cents_sql(total), f"100 * ({count})")

PUBLISHED_FACT = f"WITH {STAR_CTES} SELECT {_FACT_COLUMNS}, date_id // 100 AS year_month FROM fact"

APPENDED_FACT = (
    f"WITH {STAR_CTES} SELECT transaction_id, date_id, amount, remaining_balance, sent_bank_id, "
    "received_bank_id, status, purpose, currency, amount_exceeds_balance FROM fact"
)

STREAMED_FACT = (
    f"WITH {STAR_CTES} SELECT transaction_id, date_id, amount, status, sent_bank_id, "
    "received_bank_id, currency, amount_exceeds_balance FROM fact"
)

SUCCESSFUL_DAILY_TOTALS = f"""WITH {STAR_CTES} SELECT date_id, count(*) AS txn_count, sum(amount)::DOUBLE AS total_value
FROM fact WHERE status = 'Success' GROUP BY date_id"""
