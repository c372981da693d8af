-- The full anomaly table of the ledger (the booked-name part of 'account' is left out).
WITH bs_movement AS (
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
),
pl_movement AS (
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
    pl AS (
      SELECT *,
        CASE
          WHEN account_code LIKE '217%' OR account_code LIKE '632%' THEN
            CASE WHEN pct IS NOT NULL AND abs(pct) > 0.05 THEN 'Depreciation % change > threshold' END
          WHEN account_code LIKE '6321%' OR account_code LIKE '635%' OR account_code LIKE '515%' THEN
            CASE WHEN abs(delta) >= 1000000000 AND pct IS NOT NULL AND abs(pct) > 0.05
                 THEN 'Recurring >5% & ≥1B' END
          ELSE CASE WHEN (pct IS NOT NULL AND abs(pct) > 0.10) OR abs(delta) >= 1000000000
                    THEN 'Revenue/OPEX >10% or ≥1B' END
        END AS trigger
      FROM mom WHERE statement = 'PL'
    )
    SELECT subsidiary, account_code, period, round(pct * 100, 2) AS pct_change,
           trunc(delta_dec)::BIGINT AS abs_change, trigger,
           CASE WHEN account_code LIKE '6321%' OR account_code LIKE '635%' OR account_code LIKE '515%'
                THEN 'Recurring moved — check accruals/timing.'
                ELSE 'Revenue/OPEX moved — check billing/cut-off.' END AS cause,
           'Needs Review' AS status
    FROM pl WHERE trigger IS NOT NULL
),
gross_margin_drop AS (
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
    SELECT subsidiary, period, prev_period, prev_gm AS gm_prev, gm AS gm_cur,
           round((gm - prev_gm) * 100, 2) AS pct_change, 'Gross Margin (511-632)' AS account,
           'Gross margin drop ≥ 1%' AS trigger,
           'COGS moved vs revenue; check pricing, mix, or timing.' AS cause, 'Needs Review' AS status
    FROM h WHERE prev_period IS NOT NULL AND rev <> 0 AND prev_rev <> 0 AND gm - prev_gm <= -0.01
),
customer_revenue_variance AS (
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
),
correlation_break AS (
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
),
accounting AS (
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
),
rows AS (
  SELECT 'bs_movement' AS rule_source, subsidiary, account_code, period, pct_change, abs_change::DOUBLE AS abs_change, trigger, cause, status FROM bs_movement
  UNION ALL SELECT 'pl_movement', subsidiary, account_code, period, pct_change, abs_change::DOUBLE, trigger, cause, status FROM pl_movement
  UNION ALL SELECT 'gross_margin_drop', subsidiary, NULL, period, pct_change, NULL, trigger, cause, status FROM gross_margin_drop
  UNION ALL SELECT 'customer_revenue_variance', subsidiary, NULL, period, pct_change, abs_change::DOUBLE, trigger, cause, 'Needs Review' FROM customer_revenue_variance
  UNION ALL SELECT 'correlation_break', subsidiary, NULL, period, NULL, abs_change::DOUBLE, trigger, cause, status FROM correlation_break
  UNION ALL SELECT 'accounting_anomalies', subsidiary, NULL, period, pct_change, NULL, trigger, cause, status FROM accounting
),
graded AS (
  SELECT *, CASE WHEN abs_change >= 5000000000 THEN 'critical'
                 WHEN trigger = 'Correlation break' OR abs_change >= 2000000000 THEN 'warning'
                 ELSE 'none' END AS severity
  FROM rows
)
SELECT rule_source, subsidiary, account_code, period, pct_change, abs_change, trigger, cause, status, severity FROM graded
