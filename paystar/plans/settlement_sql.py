"""Reference SQL (DuckDB dialect) for the settlement between banks."""

from paystar.plans.star_sql import STAR_CTES

BANK_SETTLEMENT = f"""WITH {STAR_CTES}, legs AS (
 SELECT txn_date AS d, currency, sent_bank_id AS bank_id, amount AS s, NULL::DECIMAL(18,2) AS r FROM fact WHERE status = 'Success'
 UNION ALL SELECT txn_date, currency, received_bank_id, NULL, amount FROM fact WHERE status = 'Success'),
members AS (SELECT date_trunc('month', d) AS m, currency, bank_id, min(d) AS first FROM legs WHERE bank_id IS NOT NULL GROUP BY ALL),
grid AS (SELECT c.full_date, m.* FROM members m JOIN dim_date c ON date_trunc('month', c.full_date) = m.m AND c.full_date >= m.first),
flows AS (SELECT g.full_date, g.m, g.currency, g.bank_id, sum(s) AS s, sum(r) AS r FROM grid g
 LEFT JOIN legs l ON l.d = g.full_date AND l.currency IS NOT DISTINCT FROM g.currency AND l.bank_id = g.bank_id GROUP BY ALL),
net AS (SELECT *, CASE WHEN s IS NOT NULL OR r IS NOT NULL THEN coalesce(r, 0) - coalesce(s, 0) END AS n FROM flows)
SELECT full_date, currency, bank_name, s AS value_sent, r AS value_received, n AS net_flow,
 sum(n) OVER (PARTITION BY m, currency, bank_id ORDER BY full_date) AS mtd_net_flow
FROM net JOIN dim_bank USING (bank_id)"""
