-- Balance-sheet accounts with a material change above the percent threshold.
WITH cur AS (
  SELECT line_id, subsidiary, statement, trim(account_code) AS account_code, account_name,
         nullif(trim(customer), '') AS customer, period, amount, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn
        FROM ledger_lines)
  WHERE rn = 1 AND NOT is_void
),
am AS (
  SELECT subsidiary, statement, account_code, period, sum(coalesce(amount, 0)) AS amount
  FROM cur GROUP BY ALL
),
pers AS (SELECT DISTINCT subsidiary, statement, period FROM cur),
accts AS (SELECT DISTINCT subsidiary, statement, account_code FROM cur),
grid AS (
  SELECT a.subsidiary, a.statement, a.account_code, p.period,
         coalesce(am.amount, 0) AS amount, am.amount IS NULL AS filled
  FROM accts a JOIN pers p USING (subsidiary, statement)
  LEFT JOIN am USING (subsidiary, statement, account_code, period)
),
series AS (
  SELECT *, row_number() OVER w - 1 AS idx,
         lag(amount) OVER w AS prior_amt,
         avg(amount::DOUBLE) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS trail
  FROM grid
  WINDOW w AS (PARTITION BY subsidiary, statement, account_code ORDER BY period)
),
mom AS (
  SELECT subsidiary, statement, account_code, period,
         prior_amt::DOUBLE AS prior, amount::DOUBLE AS current,
         (amount - prior_amt)::DOUBLE AS delta,
         (amount - prior_amt)::DOUBLE / nullif(prior_amt::DOUBLE, 0) AS pct,
         CASE WHEN idx >= 3 THEN trail END AS trend_avg,
         amount::DOUBLE - CASE WHEN idx >= 3 THEN trail END AS trend_dev,
         amount - prior_amt AS delta_dec
  FROM series WHERE idx >= 1
)
SELECT subsidiary, account_code, period, round(pct * 100, 2) AS pct_change,
       trunc(delta_dec)::BIGINT AS abs_change, 'BS >5% & ≥1B' AS trigger,
       'Balance changed materially — check reclass/missing offset.' AS cause,
       'Needs Review' AS status
FROM mom
WHERE statement = 'BS' AND abs(delta) >= 1000000000 AND pct IS NOT NULL AND abs(pct) > 0.05
