-- All accounting-check findings in one summary schema.
WITH gm AS (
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
    SELECT subsidiary, period, prev_period, gm AS value, prev_gm AS prev_value,
           round((gm - prev_gm) * 100, 2) AS delta_pp, 'GrossMargin Δ≥1pp' AS rule,
           'Gross Margin' AS account, 'Pricing/COGS timing or one-off cost' AS cause
    FROM h WHERE prev_period IS NOT NULL AND gm IS NOT NULL AND prev_gm IS NOT NULL
      AND abs(gm - prev_gm) >= 0.01
),
pld AS (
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
    SELECT subsidiary, period, cogs::DOUBLE AS value,
           (cogs - prev_cogs)::DOUBLE / nullif(prev_cogs::DOUBLE, 0) AS pct_change,
           'P&L Depreciation Δ%' AS rule, '632* (Depreciation proxy)' AS account, 'New asset, disposal, or misclassification' AS cause
    FROM h
    WHERE prev_period IS NOT NULL
      AND (cogs - prev_cogs)::DOUBLE / nullif(prev_cogs::DOUBLE, 0) IS NOT NULL
      AND abs((cogs - prev_cogs)::DOUBLE / nullif(prev_cogs::DOUBLE, 0)) >= 0.10
),
v217 AS (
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
    SELECT subsidiary, period, acc217::DOUBLE AS value,
           (acc217 - prev_acc217)::DOUBLE / nullif(prev_acc217::DOUBLE, 0) AS pct_change,
           'BS 217* Δ%' AS rule, '217* (Acc. Depreciation)' AS account, '' AS cause
    FROM h
    WHERE prev_period IS NOT NULL
      AND (acc217 - prev_acc217)::DOUBLE / nullif(prev_acc217::DOUBLE, 0) IS NOT NULL
      AND abs((acc217 - prev_acc217)::DOUBLE / nullif(prev_acc217::DOUBLE, 0)) >= 0.10
),
v214 AS (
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
),
cr AS (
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
    SELECT subsidiary, period, cogs_ratio AS value, cogs_mean AS hist_mean,
           cogs_ratio - cogs_mean AS delta, 'COGS/Revenue ratio drift' AS rule,
           '632* vs 511*' AS account, 'Inefficiency or pricing mismatch' AS cause
    FROM h WHERE cogs_ratio IS NOT NULL AND abs(cogs_ratio - cogs_mean) >= 0.02
),
sga AS (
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
    SELECT subsidiary, period, sga::DOUBLE AS value, sga_share AS share, sga_mean AS hist_mean,
           'SG&A % of Revenue spike' AS rule, '641*/642*' AS account, 'Overhead spike vs revenue' AS cause
    FROM h WHERE sga_share IS NOT NULL AND sga_share > sga_mean * 1.10
),
fe AS (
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
    SELECT subsidiary, period, fin_exp::DOUBLE AS value,
           (fin_exp - prev_fin_exp)::DOUBLE / nullif(prev_fin_exp::DOUBLE, 0) AS pct_change,
           'Financial expenses (635*) swing' AS rule, '635*' AS account, 'Debt/investment swing or FX' AS cause
    FROM h
    WHERE prev_period IS NOT NULL
      AND (fin_exp - prev_fin_exp)::DOUBLE / nullif(prev_fin_exp::DOUBLE, 0) IS NOT NULL
      AND abs((fin_exp - prev_fin_exp)::DOUBLE / nullif(prev_fin_exp::DOUBLE, 0)) >= 0.50
),
fi AS (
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
    SELECT subsidiary, period, fin_inc::DOUBLE AS value,
           (fin_inc - prev_fin_inc)::DOUBLE / nullif(prev_fin_inc::DOUBLE, 0) AS pct_change,
           'Financial income (515*) swing' AS rule, '515*' AS account, 'Debt/investment swing or FX' AS cause
    FROM h
    WHERE prev_period IS NOT NULL
      AND (fin_inc - prev_fin_inc)::DOUBLE / nullif(prev_fin_inc::DOUBLE, 0) IS NOT NULL
      AND abs((fin_inc - prev_fin_inc)::DOUBLE / nullif(prev_fin_inc::DOUBLE, 0)) >= 0.50
),
mm AS (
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
    ),
    x AS (
      SELECT *, (cogs - prev_cogs) AS xd, (acc217 + acc214) - (prev_acc217 + prev_acc214) AS yd FROM h
    )
    SELECT subsidiary, period, xd::DOUBLE AS pl_dep_delta, yd::DOUBLE AS bs_accdep_delta,
           abs(xd - yd)::DOUBLE / abs(yd)::DOUBLE AS diff_pct,
           'BS↔PL Depreciation mismatch' AS rule, '217*+214* vs 632*' AS account,
           'New asset, disposal, or misclassification' AS cause
    FROM x WHERE prev_period IS NOT NULL AND yd IS NOT NULL AND yd <> 0
      AND abs(xd - yd)::DOUBLE / abs(yd)::DOUBLE > 0.05
),
acc AS (
SELECT subsidiary, account, delta_pp AS pct_change, 'points' AS pct_unit, value AS abs_value, period, rule AS trigger, cause, '' AS status FROM gm
UNION ALL SELECT subsidiary, account, pct_change, 'fraction' AS pct_unit, value AS abs_value, period, rule AS trigger, cause, '' AS status FROM pld
UNION ALL SELECT subsidiary, account, pct_change, 'fraction' AS pct_unit, value AS abs_value, period, rule AS trigger, cause, '' AS status FROM v217
UNION ALL SELECT subsidiary, account, pct_change, 'fraction' AS pct_unit, value AS abs_value, period, rule AS trigger, cause, '' AS status FROM v214
UNION ALL SELECT subsidiary, account, NULL::DOUBLE AS pct_change, NULL::VARCHAR AS pct_unit, value AS abs_value, period, rule AS trigger, cause, '' AS status FROM cr
UNION ALL SELECT subsidiary, account, NULL::DOUBLE AS pct_change, NULL::VARCHAR AS pct_unit, value AS abs_value, period, rule AS trigger, cause, '' AS status FROM sga
UNION ALL SELECT subsidiary, account, pct_change, 'fraction' AS pct_unit, value AS abs_value, period, rule AS trigger, cause, '' AS status FROM fe
UNION ALL SELECT subsidiary, account, pct_change, 'fraction' AS pct_unit, value AS abs_value, period, rule AS trigger, cause, '' AS status FROM fi
UNION ALL SELECT subsidiary, account, diff_pct AS pct_change, 'fraction' AS pct_unit, NULL::DOUBLE AS abs_value, period, rule AS trigger, cause, '' AS status FROM mm
)
SELECT subsidiary, account, period, pct_change, pct_unit, abs_value, trigger, cause, status FROM acc
