-- Effective rule thresholds per subsidiary: defaults, then global, then own settings.
WITH defaults(setting_key, d) AS (VALUES
  ('materiality_vnd', 1000000000.0), ('recurring_pct_threshold', 0.05),
  ('revenue_opex_pct_threshold', 0.10), ('bs_pct_threshold', 0.05), ('min_trend_periods', 3.0),
  ('gm_drop_threshold_pct', 0.01), ('gross_margin_pct_delta', 0.01), ('depr_pct_delta', 0.10),
  ('cogs_ratio_delta', 0.02), ('sga_pct_of_rev_delta', 0.10), ('fin_swing_pct', 0.50),
  ('bs_pl_dep_diff_pct', 0.05)),
s AS (
  SELECT lower(trim(setting_key)) AS setting_key, subsidiary,
         regexp_replace(value, '[\s,]', '', 'g') AS v, updated_at
  FROM threshold_settings
),
p AS (
  SELECT setting_key, subsidiary, updated_at, v LIKE '%\%' ESCAPE '\' AS pct,
         CASE WHEN v LIKE '%\%' ESCAPE '\' THEN v[1:-2] ELSE v END AS body
  FROM s WHERE setting_key IN (SELECT setting_key FROM defaults)
),
n AS (
  SELECT setting_key, subsidiary, updated_at, pct,
         CASE WHEN regexp_full_match(body, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN body::DOUBLE END AS num
  FROM p
),
v AS (
  SELECT setting_key, subsidiary, updated_at,
         CASE WHEN pct THEN num / 100
              WHEN setting_key NOT IN ('materiality_vnd', 'min_trend_periods') AND num > 1 AND num <= 100 THEN num / 100
              ELSE num END AS value
  FROM n WHERE num IS NOT NULL
),
latest AS (SELECT setting_key, subsidiary, arg_max(value, updated_at) AS value FROM v GROUP BY ALL),
subs AS (SELECT DISTINCT subsidiary FROM ledger_lines)
SELECT s.subsidiary, d.setting_key, coalesce(o.value, g.value, d.d) AS value,
       CASE WHEN o.value IS NOT NULL THEN 'subsidiary' WHEN g.value IS NOT NULL THEN 'global'
            ELSE 'default' END AS source
FROM subs s CROSS JOIN defaults d
LEFT JOIN latest g ON g.subsidiary IS NULL AND g.setting_key = d.setting_key
LEFT JOIN latest o ON o.subsidiary = s.subsidiary AND o.setting_key = d.setting_key
