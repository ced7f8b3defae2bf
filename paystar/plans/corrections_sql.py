"""Reference SQL (DuckDB dialect) for the correction jobs."""

from paystar.plans.star_sql import VERSIONS_CTES, clean

_ID = clean("TransactionID")

CORRECTION_DRIFT = f"""WITH own AS (
 SELECT ExportFile, {_ID} AS id, max(ExportedAt) AS t, arg_max(Amount, ExportedAt)::DECIMAL(28,2) AS amount
 FROM payment_export GROUP BY ALL),
newest AS (SELECT id, max(t) AS t, arg_max(amount, t) AS amount FROM own WHERE id IS NOT NULL GROUP BY id)
SELECT ExportFile AS export_file, count(o.id) AS transactions, count(*) FILTER (WHERE n.t > o.t) AS superseded,
 coalesce(sum(n.amount - o.amount) FILTER (WHERE n.t > o.t), 0) AS net_change,
 coalesce(sum(abs(n.amount - o.amount)) FILTER (WHERE n.t > o.t), 0) AS absolute_change
FROM own o LEFT JOIN newest n ON n.id = o.id GROUP BY ExportFile"""

# For each report month the newest versions known by its end, straight from the definition.
RESTATED_MONTHS = f"""WITH {VERSIONS_CTES},
reports AS (SELECT unnest(generate_series(date_trunc('month', min(ExportedAt)), date_trunc('month', max(ExportedAt)),
 INTERVAL 1 MONTH)) AS r FROM payment_export),
known AS (SELECT r, c.* FROM reports JOIN conformed c ON date_trunc('month', c.exported_at) <= r
 QUALIFY row_number() OVER (PARTITION BY r, transaction_id ORDER BY _rn) = 1)
SELECT strftime(r, '%Y%m')::INTEGER AS report_month, strftime(txn_date, '%Y%m')::INTEGER AS value_month,
 count(*) AS txn_count, sum(amount)::DOUBLE AS total_value
FROM known WHERE txn_date IS NOT NULL AND raw_amount >= 0 AND status = 'Success' GROUP BY 1, 2"""
