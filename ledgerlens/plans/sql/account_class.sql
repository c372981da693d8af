-- Every statement and account code of the extract with group, class and cause.
WITH codes AS (SELECT DISTINCT statement, trim(account_code) AS account_code FROM ledger_lines),
k AS (SELECT *, replace(account_code, ' ', '') AS key FROM codes)
SELECT statement, account_code,
  CASE WHEN key LIKE '511%' THEN 'revenue' WHEN key LIKE '632%' THEN 'cogs'
       WHEN key LIKE '641%' OR key LIKE '642%' THEN 'sga' WHEN key LIKE '635%' THEN 'fin_exp'
       WHEN key LIKE '515%' THEN 'fin_inc' WHEN key LIKE '217%' THEN 'acc217'
       WHEN key LIKE '214%' THEN 'acc214' ELSE 'other' END AS "group",
  CASE WHEN statement = 'PL' THEN
       CASE WHEN key LIKE '6321%' OR key LIKE '635%' OR key LIKE '515%' THEN 'Recurring'
            ELSE 'Revenue/OPEX' END END AS pl_class,
  (key LIKE '217%' OR key LIKE '632%') AS pct_only,
  CASE WHEN statement = 'BS' THEN 'Balance changed materially — check reclass/missing offset.'
       WHEN key LIKE '6321%' OR key LIKE '635%' OR key LIKE '515%' THEN 'Recurring moved — check accruals/timing.'
       ELSE 'Revenue/OPEX moved — check billing/cut-off.' END AS cause
FROM k
