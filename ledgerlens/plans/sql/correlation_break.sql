-- Months in which two rule-linked account groups broke the expected relation.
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
),
rules AS (
  SELECT rule_id,
    list_filter(list_transform(string_split(left_patterns, '|'), lambda x: trim(x)), lambda x: x <> '') AS lp,
    list_filter(list_transform(string_split(right_patterns, '|'), lambda x: trim(x)), lambda x: x <> '') AS rp,
    CASE WHEN lower(trim(relation)) IN ('inverse', 'opposite', 'neg', 'negative') THEN 'inverse'
         ELSE 'directional' END AS relation,
    coalesce(cause, 'Correlation mismatch') AS cause,
    left_patterns || ' ↔ ' || right_patterns AS account_label
  FROM corr_rules
),
nrules AS (SELECT * FROM rules WHERE len(coalesce(lp, [])) > 0 AND len(coalesce(rp, [])) > 0),
pats AS (
  SELECT rule_id, 'L' AS side, unnest(lp) AS pattern FROM nrules
  UNION ALL SELECT rule_id, 'R' AS side, unnest(rp) AS pattern FROM nrules
),
ledger_codes AS (SELECT DISTINCT trim(account_code) AS account_code FROM ledger_lines),
codes AS (
  SELECT DISTINCT p.rule_id, p.side, a.account_code
  FROM pats p JOIN ledger_codes a
    ON (CASE WHEN p.pattern LIKE '%*' THEN starts_with(a.account_code, p.pattern[1:-2])
             ELSE a.account_code = p.pattern END)
),
sums AS (
  SELECT c.rule_id, m.subsidiary, m.period,
         coalesce(sum(CASE WHEN c.side = 'L' THEN m.delta_dec END), 0) AS l,
         coalesce(sum(CASE WHEN c.side = 'R' THEN m.delta_dec END), 0) AS r
  FROM mom m JOIN codes c USING (account_code)
  GROUP BY ALL
)
SELECT s.rule_id, s.subsidiary, s.period, l::DOUBLE AS left_delta, r::DOUBLE AS right_delta,
       n.relation, trunc(l)::BIGINT AS abs_change, n.account_label AS account,
       'Correlation break' AS trigger, n.cause, 'Needs Review' AS status
FROM sums s JOIN nrules n USING (rule_id)
WHERE abs(l) >= 1000000000
  AND NOT (CASE WHEN n.relation = 'inverse' THEN (l > 0 AND r < 0) OR (l < 0 AND r > 0)
                ELSE (l > 0 AND r > 0) OR (l < 0 AND r < 0) END)
