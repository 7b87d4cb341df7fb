"""DuckDB SQL reference implementations of the `bidding` queries."""

from bidwright.queries import inputs_sql as sql

_PLAN_DOUBLE_COLUMNS = (
    "cost, value_per_click_pred, bid_old, bid_cap_min, bid_cap_max, bid_new"
)
_PLANS_CTE = f"""plans AS (
    SELECT *, bid_new / {sql.floored("bid_old")} AS r FROM (
        SELECT * REPLACE ({sql.expand_template(_PLAN_DOUBLE_COLUMNS, sql.nan_to_null("$") + " AS $")})
        FROM bid_plans))"""
_DATE_AND_PLACEMENT_NOT_NULL = sql.expand_template(
    f"date, {sql.PLACEMENT_COLUMNS}", "$ IS NOT NULL", " AND "
)

RANKED_CHANGES = f"""
WITH {sql.RECOMMENDED_CTE}
SELECT row_id, row_number() OVER (ORDER BY change_pct DESC NULLS LAST, row_id) AS change_rank,
    value_per_click_current, value_per_click_pred, bid_old, ratio_capped, bid_new, change_pct
FROM recommended
"""

_OUTPUT_COLUMNS = (
    "row_id, market, channel, device, campaign, ad_group, bid_old, bid_new, change_pct"
)

EXTREME_CHANGES = f"""
WITH {sql.RECOMMENDED_CTE},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY change_pct DESC, row_id) AS rank, count(*) OVER () AS n
    FROM recommended WHERE change_pct IS NOT NULL)
SELECT 'increase' AS direction, rank::INT AS place, {_OUTPUT_COLUMNS} FROM ranked WHERE rank <= 5
UNION ALL
SELECT 'decrease', (rank - greatest(n - 5, 0))::INT, {_OUTPUT_COLUMNS} FROM ranked WHERE rank > n - 5
"""

EXTREME_CHANGES_PER_CAMPAIGN = f"""
WITH {sql.RECOMMENDED_CTE}
SELECT campaign, CASE WHEN change_pct > 0 THEN 'increase' ELSE 'decrease' END AS direction,
    (row_number() OVER (PARTITION BY campaign, change_pct > 0
        ORDER BY abs(change_pct) DESC, row_id))::INT AS place,
    row_id, date, ad_group, bid_old, bid_new, change_pct
FROM recommended WHERE campaign IS NOT NULL AND change_pct <> 0 QUALIFY place <= 5
"""

BID_RANGE = f"""
WITH {sql.RECOMMENDED_CTE}
SELECT count(*) AS n_rows, count(bid_new) AS n_recommended,
    count(*) FILTER (change_pct > 0) AS n_raised, count(*) FILTER (change_pct < 0) AS n_cut,
    count(*) FILTER (change_pct = 0) AS n_unchanged,
    min(bid_new) AS min_bid_new, max(bid_new) AS max_bid_new,
    min(change_pct) AS min_change_pct, max(change_pct) AS max_change_pct
FROM recommended
"""

BINDING_LIMITS = f"""
WITH {sql.RECOMMENDED_CTE}
SELECT market, channel, count(*) AS n_rows, count(*) - count(bid_new) AS n_no_bid,
    count(bid_new) FILTER (ratio < 0.8::DOUBLE) AS n_limit_low,
    count(bid_new) FILTER (ratio > 1.2::DOUBLE) AS n_limit_high,
    count(bid_new) FILTER (bid_new > bid_old * ratio_capped) AS n_cap_raised,
    count(bid_new) FILTER (bid_new < bid_old * ratio_capped) AS n_cap_lowered,
    count(bid_new) FILTER (bid_cap_min > bid_cap_max) AS n_crossed_caps,
    count(bid_new) FILTER (abs(change_pct) > 0.200001) AS n_beyond_limit
FROM recommended GROUP BY market, channel
"""

BID_SHEET = f"""
WITH {sql.RECOMMENDED_CTE}
SELECT {sql.PLACEMENT_COLUMNS}, row_id, date, bid_old, bid_new, change_pct
FROM recommended WHERE {_DATE_AND_PLACEMENT_NOT_NULL} AND bid_new IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {sql.PLACEMENT_COLUMNS} ORDER BY date DESC, row_id DESC) = 1
"""

BID_PATHS = f"""
WITH RECURSIVE {sql.RECOMMENDED_CTE},
steps AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY {sql.PLACEMENT_COLUMNS}) AS placement,
        row_number() OVER (PARTITION BY {sql.PLACEMENT_COLUMNS} ORDER BY date, row_id) AS step,
        row_id, ratio_capped, bid_old, bid_new, bid_cap_min, bid_cap_max
    FROM recommended WHERE {_DATE_AND_PLACEMENT_NOT_NULL} AND bid_new IS NOT NULL),
paths AS (
    SELECT placement, row_id, step, ratio_capped, bid_old AS bid_before, bid_new AS bid_after
    FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.placement, steps.row_id, steps.step, steps.ratio_capped, paths.bid_after,
        least(greatest(paths.bid_after * steps.ratio_capped, bid_cap_min), bid_cap_max)
    FROM paths JOIN steps ON steps.placement = paths.placement AND steps.step = paths.step + 1)
SELECT * EXCLUDE (placement) FROM paths
"""

_STEP_LIMITED_RATIO = sql.clamp(
    "ratio", "(100 - step_limit_pct) / 1e2", "(100 + step_limit_pct) / 1e2"
)

STEP_LIMIT_TOTALS = f"""
WITH {sql.RECOMMENDED_CTE},
trials AS (
    SELECT * REPLACE (least(greatest(bid_old * {_STEP_LIMITED_RATIO}, bid_cap_min), bid_cap_max) AS bid_new)
    FROM (
        SELECT *, unnest([0, 5, 10, 20, 35, 50]) AS step_limit_pct
        FROM recommended WHERE bid_new IS NOT NULL))
SELECT * EXCLUDE (conv, conv_pred), rev_pred - rev AS lift_abs,
    100 * (rev_pred - rev) / {sql.floored("rev")} AS lift_pct
FROM (
    SELECT step_limit_pct, count(*) AS n_plans, count(*) FILTER (r > 1) AS n_raised,
        {sql.ACTUAL_SUMS}, {sql.PROJECTED_SUMS}
    FROM ({sql.projected("trials", "0.5", "1", "1")}) GROUP BY step_limit_pct)
"""

_LATEST_CHANGE_TEMPLATE = f"""
    SELECT date, {sql.PLACEMENT_COLUMNS}, (bid_new - bid_old) / {sql.floored("bid_old")} AS change
    FROM {{table}} WHERE {_DATE_AND_PLACEMENT_NOT_NULL} AND bid_new IS NOT NULL AND bid_old > 0
    QUALIFY row_number() OVER (PARTITION BY date, {sql.PLACEMENT_COLUMNS} ORDER BY {{id}} DESC) = 1"""

PLAN_AGREEMENT = f"""
WITH {sql.RECOMMENDED_CTE}, {_PLANS_CTE}
SELECT market, channel, count(*) AS n_paired,
    count(*) FILTER (sign(by_hand.change) = sign(by_policy.change)) AS n_agreeing,
    count(*) FILTER (sign(by_hand.change) * sign(by_policy.change) < 0) AS n_opposed,
    avg(by_hand.change) AS avg_planned_change, avg(by_policy.change) AS avg_recommended_change
FROM ({_LATEST_CHANGE_TEMPLATE.format(table="plans", id="plan_id")}) by_hand
JOIN ({_LATEST_CHANGE_TEMPLATE.format(table="recommended", id="row_id")}) by_policy
USING (date, {sql.PLACEMENT_COLUMNS})
GROUP BY market, channel
"""

GUARDRAIL_BREACHES = f"""
WITH {_PLANS_CTE},
checked AS (
    SELECT *, bid_old * {sql.clamp("r", "0.8::DOUBLE", "1.2::DOUBLE")} AS limited,
        {sql.clamp("limited", "bid_cap_min", "bid_cap_max")} AS bid_allowed
    FROM plans)
SELECT plan_id, campaign,
    CASE WHEN bid_allowed IS NULL THEN 'missing'
        WHEN bid_cap_min > bid_cap_max THEN 'crossed_caps'
        WHEN bid_new < bid_cap_min THEN 'below_cap'
        WHEN bid_new > bid_cap_max THEN 'above_cap'
        ELSE 'beyond_limit' END AS reason,
    bid_old, bid_new, bid_allowed
FROM checked WHERE bid_allowed IS NULL OR abs(bid_allowed - bid_new) > 1e-9
"""

BUDGET_FACTORS = f"""
WITH {_PLANS_CTE},
trials AS (
    SELECT campaign, factor, count(*) AS n_plans, sum(cost) AS budget,
        sum(cost * least(greatest(factor * bid_new, bid_cap_min), bid_cap_max)
            / {sql.floored("bid_old")}) AS spend,
        spend <= budget * (1 + 1e-9) AS affordable
    FROM (
        SELECT *, unnest(range(10001)) / 1e4 AS factor FROM plans
        WHERE campaign IS NOT NULL AND bid_cap_min IS NOT NULL AND bid_cap_max IS NOT NULL
            AND cost > 0 AND bid_old > 0 AND bid_new > 0)
    GROUP BY campaign, factor)
SELECT campaign, max(n_plans) AS n_plans, max(budget) AS budget,
    arg_max(spend, trials.factor) AS spend_planned,
    coalesce(max(trials.factor) FILTER (affordable), 0) AS factor,
    coalesce(arg_max(spend, trials.factor) FILTER (affordable), arg_min(spend, trials.factor))
        AS spend_scaled,
    bool_or(affordable) AS feasible
FROM trials GROUP BY campaign
"""

BREAK_EVEN_ELASTICITIES = f"""
WITH {_PLANS_CTE},
trials AS (
    SELECT market, channel, e, count(*) AS n, sum(cost * (r - 1)) AS extra,
        sum(clicks * value_per_click_pred * (pow(r, e) - 1)) AS gain,
        gain >= extra * (1 - 1e-9) AS pays
    FROM (
        SELECT *, unnest(range(2001)) / 1e3 AS e FROM plans
        WHERE market IS NOT NULL AND channel IS NOT NULL AND r > 1
            AND clicks > 0 AND cost > 0 AND value_per_click_pred > 0 AND bid_old > 0)
    GROUP BY market, channel, e)
SELECT market, channel, max(n) AS n_plans, max(extra) AS extra_cost,
    min(e) FILTER (pays) AS elasticity, arg_min(gain, e) FILTER (pays) AS extra_revenue
FROM trials GROUP BY market, channel
"""

# Each bid is `t * weight`, clamped to its limits, so spend is piecewise linear in t. Evaluate spend
# at every breakpoint (where a bid reaches a limit) and interpolate between adjacent breakpoints.
OPTIMAL_ALLOCATION = f"""
WITH {sql.USABLE_CTE},
used AS (
    SELECT row_id, date, clicks, cost, bid_old, value_per_click_pred AS pred,
        greatest(bid_old, 1e-6) AS old, old * pow(clicks * pred / cost, 10) AS weight,
        least(greatest(bid_old * 0.8::DOUBLE, bid_cap_min), bid_cap_max) AS low,
        least(greatest(bid_old * 1.2::DOUBLE, bid_cap_min), bid_cap_max) AS high
    FROM usable JOIN ({sql.deduplicate_estimates("DESC")}) USING (row_id)
    WHERE date IS NOT NULL AND clicks > 0 AND cost > 0 AND pred > 0 AND bid_old > 0
        AND bid_cap_min > 0 AND bid_cap_max > 0),
bends AS (
    SELECT date, t, sum(cost) AS budget,
        sum(cost * least(greatest(t * weight, low), high) / old) AS spend
    FROM (SELECT DISTINCT date, unnest([low / weight, high / weight]) AS t FROM used)
    JOIN used USING (date) GROUP BY ALL),
days AS (
    SELECT date, max(budget) AS day_budget, min(spend) <= day_budget * (1 + 1e-9) AS feasible,
        max([t, spend]) FILTER (spend <= budget) AS a, min([t, spend]) FILTER (spend > budget) AS b,
        (day_budget - a[2]) / nullif(b[2] - a[2], 0) AS part,
        coalesce(a[1] + (b[1] - a[1]) * part, a[1], 0) AS best
    FROM bends GROUP BY date)
SELECT row_id, date, day_budget, feasible, bid_old,
    least(greatest(best * weight, low), high) AS bid_new, cost * (bid_new / old) AS cost_pred,
    clicks * pow(bid_new / old, 0.9::DOUBLE) * pred * 1.15::DOUBLE AS rev_pred
FROM used JOIN days USING (date)
"""
