"""Reference SQL (DuckDB dialect) for the account jobs."""

from paystar.plans.star_sql import STAR_CTES

_PAID = f"""WITH {STAR_CTES}, paid AS (
 SELECT customer_account_number AS a, (date_id // 100)::INTEGER AS ym, date_trunc('month', txn_date)::DATE AS m, count(*) AS n
 FROM fact WHERE status = 'Success' AND customer_account_number IS NOT NULL GROUP BY ALL)"""

ACCOUNT_REPEAT_RATE = f"""{_PAID} SELECT ym // 100 AS year, ym % 100 AS month, count(*) AS active_accounts,
 count(*) FILTER (WHERE n >= 2) AS repeat_accounts, count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM paid GROUP BY ym"""

ACCOUNT_COHORTS = f"""{_PAID}, cohorts AS (SELECT a, min(m) AS c FROM paid GROUP BY a),
sizes AS (SELECT c, count(*) AS size FROM cohorts GROUP BY c),
grid AS (SELECT c, size, unnest(generate_series(c, (SELECT max(m) FROM paid), INTERVAL 1 MONTH))::DATE AS m FROM sizes)
SELECT strftime(g.c, '%Y%m')::INTEGER AS cohort_month, strftime(g.m, '%Y%m')::INTEGER AS active_month,
 any_value(size) AS cohort_accounts, count(p.a) AS active_accounts, count(p.a) / any_value(size) AS retention
FROM grid g LEFT JOIN (SELECT * FROM paid JOIN cohorts USING (a)) p ON p.c = g.c AND p.m = g.m GROUP BY g.c, g.m"""
