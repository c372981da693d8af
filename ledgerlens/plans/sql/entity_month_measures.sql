-- One row per subsidiary and profit-and-loss month with every accounting measure.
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
)
SELECT * FROM em
