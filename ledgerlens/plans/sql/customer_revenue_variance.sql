-- Customer revenue swings beyond the percent threshold or the materiality.
WITH cur AS (
  SELECT line_id, subsidiary, statement, trim(account_code) AS account_code, account_name,
         nullif(trim(customer), '') AS customer, period, amount, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn
        FROM ledger_lines)
  WHERE rn = 1 AND NOT is_void
), plp AS (SELECT DISTINCT subsidiary, period FROM cur WHERE statement = 'PL'),
cv AS (
  SELECT subsidiary, customer, period, sum(coalesce(amount, 0)) AS amount
  FROM cur WHERE statement = 'PL' AND account_code LIKE '511%' AND customer IS NOT NULL
  GROUP BY ALL
),
custs AS (SELECT DISTINCT subsidiary, customer FROM cv),
g AS (
  SELECT c.subsidiary, c.customer, p.period, coalesce(cv.amount, 0) AS cur_amt
  FROM custs c JOIN plp p USING (subsidiary) LEFT JOIN cv USING (subsidiary, customer, period)
),
s AS (
  SELECT *, lag(cur_amt) OVER (PARTITION BY subsidiary, customer ORDER BY period) AS prev_amt FROM g
)
SELECT subsidiary, customer, period, prev_amt::DOUBLE AS prev_value, cur_amt::DOUBLE AS cur_value,
       round((cur_amt - prev_amt)::DOUBLE / nullif(prev_amt::DOUBLE, 0) * 100, 2) AS pct_change,
       trunc(cur_amt - prev_amt)::BIGINT AS abs_change,
       'Revenue by customer variance' AS trigger,
       'Customer-level shift; check orders, churn, or timing.' AS cause
FROM s
WHERE prev_amt IS NOT NULL
  AND ((prev_amt <> 0 AND abs((cur_amt - prev_amt)::DOUBLE / prev_amt::DOUBLE) > 0.10)
       OR abs(cur_amt - prev_amt) >= 1000000000)
