-- Account codes of the ledger matched by each rule side.
WITH rules AS (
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
)
SELECT rule_id, side, account_code FROM codes
