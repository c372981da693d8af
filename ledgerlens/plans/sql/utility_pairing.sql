-- Utility revenue account paired with the utility cost account, margin per month.
WITH cur AS (
  SELECT line_id, subsidiary, statement, trim(account_code) AS account_code, account_name,
         nullif(trim(customer), '') AS customer, period, amount, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn
        FROM ledger_lines)
  WHERE rn = 1 AND NOT is_void
),
ra AS (SELECT subsidiary, min(account_code) AS revenue_account FROM cur
       WHERE account_code LIKE '511%' AND lower(account_name) LIKE '%utilit%' GROUP BY ALL),
ca AS (SELECT subsidiary, min(account_code) AS cost_account FROM cur
       WHERE account_code LIKE '632%' AND lower(account_name) LIKE '%utilit%' GROUP BY ALL),
pair AS (SELECT * FROM ra JOIN ca USING (subsidiary)),
plp AS (SELECT DISTINCT subsidiary, period FROM cur WHERE statement = 'PL'),
v AS (
  SELECT p.subsidiary, p.period, pr.revenue_account, pr.cost_account,
    (SELECT coalesce(sum(coalesce(c.amount, 0)), 0) FROM cur c WHERE c.statement = 'PL' AND c.subsidiary = p.subsidiary
       AND c.period = p.period AND c.account_code = pr.revenue_account)::DOUBLE AS rev,
    (SELECT coalesce(sum(coalesce(c.amount, 0)), 0) FROM cur c WHERE c.statement = 'PL' AND c.subsidiary = p.subsidiary
       AND c.period = p.period AND c.account_code = pr.cost_account)::DOUBLE AS cost
  FROM plp p JOIN pair pr USING (subsidiary)
)
SELECT subsidiary, revenue_account, cost_account, period, rev, cost, (rev - cost) / rev * 100 AS gm_pct
FROM v WHERE rev > 0
