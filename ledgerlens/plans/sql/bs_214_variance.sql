-- BS 214* Δ% check.
WITH cur AS (
  SELECT line_id, subsidiary, statement, trim(account_code) AS account_code, account_name,
         nullif(trim(customer), '') AS customer, period, amount, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn
        FROM ledger_lines)
  WHERE rn = 1 AND NOT is_void
),
em AS (
  SELECT subsidiary, period,
    sum(CASE WHEN statement = 'PL' AND account_code LIKE '511%' THEN coalesce(amount, 0) ELSE 0 END) AS rev,
    sum(CASE WHEN statement = 'PL' AND account_code LIKE '632%' THEN coalesce(amount, 0) ELSE 0 END) AS cogs,
    sum(CASE WHEN statement = 'PL' AND (account_code LIKE '641%' OR account_code LIKE '642%') THEN coalesce(amount, 0) ELSE 0 END) AS sga,
    sum(CASE WHEN statement = 'PL' AND account_code LIKE '635%' THEN coalesce(amount, 0) ELSE 0 END) AS fin_exp,
    sum(CASE WHEN statement = 'PL' AND account_code LIKE '515%' THEN coalesce(amount, 0) ELSE 0 END) AS fin_inc,
    CASE WHEN bool_or(statement = 'BS') THEN sum(CASE WHEN statement = 'BS' AND account_code LIKE '217%' THEN coalesce(amount, 0) ELSE 0 END) END AS acc217,
    CASE WHEN bool_or(statement = 'BS') THEN sum(CASE WHEN statement = 'BS' AND account_code LIKE '214%' THEN coalesce(amount, 0) ELSE 0 END) END AS acc214
  FROM cur GROUP BY subsidiary, period
  HAVING bool_or(statement = 'PL')
),
h AS (
  SELECT *,
    lag(period) OVER w AS prev_period,
    lag(rev) OVER w AS prev_rev, lag(cogs) OVER w AS prev_cogs,
    lag(fin_exp) OVER w AS prev_fin_exp, lag(fin_inc) OVER w AS prev_fin_inc,
    lag(acc217) OVER w AS prev_acc217, lag(acc214) OVER w AS prev_acc214,
    (rev - cogs)::DOUBLE / nullif(rev::DOUBLE, 0) AS gm,
    lag((rev - cogs)::DOUBLE / nullif(rev::DOUBLE, 0)) OVER w AS prev_gm,
    cogs::DOUBLE / nullif(rev::DOUBLE, 0) AS cogs_ratio,
    sga::DOUBLE / nullif(rev::DOUBLE, 0) AS sga_share,
    avg(cogs::DOUBLE / nullif(rev::DOUBLE, 0)) OVER (PARTITION BY subsidiary) AS cogs_mean,
    avg(sga::DOUBLE / nullif(rev::DOUBLE, 0)) OVER (PARTITION BY subsidiary) AS sga_mean
  FROM em
  WINDOW w AS (PARTITION BY subsidiary ORDER BY period)
)
SELECT subsidiary, period, acc214::DOUBLE AS value,
       (acc214 - prev_acc214)::DOUBLE / nullif(prev_acc214::DOUBLE, 0) AS pct_change,
       'BS 214* Δ%' AS rule, '214* (Acc. Depreciation SCC)' AS account, '' AS cause
FROM h
WHERE prev_period IS NOT NULL
  AND (acc214 - prev_acc214)::DOUBLE / nullif(prev_acc214::DOUBLE, 0) IS NOT NULL
  AND abs((acc214 - prev_acc214)::DOUBLE / nullif(prev_acc214::DOUBLE, 0)) >= 0.10
