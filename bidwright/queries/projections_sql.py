"""DuckDB reference SQL for the queries in `projections` that have exact results."""

from bidwright.queries import inputs_sql as sql

_DAILY_CTE = f"{sql.USABLE_CTE}, {sql.PROJECTED_CTE}, daily AS ({sql.compare_daily('usable', 'projected')})"
_BASELINE_CTE = f"""{sql.USABLE_CTE},
baseline AS (
    FROM usable
    WHERE date BETWEEN (SELECT min(date) FROM bid_plans) AND (SELECT max(date) FROM bid_plans))"""
_RAISED_CTE = f"""{sql.PROJECTED_CTE},
raised AS (FROM projected WHERE r > 1 AND market IS NOT NULL AND channel IS NOT NULL)"""
_LIFT_PCT = f"100 * (rev_pred - rev) / {sql.floored('rev')}"

PLAN_PROJECTIONS = f"""
WITH {sql.PROJECTED_CTE}
SELECT plan_id, clicks_pred, cost_pred, rev_pred, conv_pred,
    rev_pred / {sql.floored("cost_pred")} AS roas_pred, r - 1 AS bid_change_pct,
    lift AS rev_change_abs, lift / {sql.floored("revenue")} AS rev_change_pct
FROM projected
"""

DAILY_COMPARISON = f"WITH {_DAILY_CTE} SELECT * FROM daily"

_KPI_COLUMNS = "cost, rev, conv, roas, cost_pred, rev_pred, conv_pred, roas_pred"

ROLLING_MEANS = f"""
WITH {_DAILY_CTE}
SELECT date, {sql.expand_template(_KPI_COLUMNS, "avg($) OVER recent AS $_roll")}
FROM daily WINDOW recent AS (ORDER BY date ROWS 6 PRECEDING)
"""

CUMULATIVE_REVENUE = f"""
WITH {_DAILY_CTE}
SELECT date, rev, rev_pred,
    sum(rev) OVER (ORDER BY date) AS rev_cum, sum(rev_pred) OVER (ORDER BY date) AS rev_pred_cum
FROM daily
"""

_SCENARIO_TOTALS_TEMPLATE = sql.aggregate_kpi_totals(
    f"({sql.compare_daily('usable', '$')})"
)
_SCENARIO_KPIS_TEMPLATE = (
    f"SELECT '$' AS scenario, * FROM ({_SCENARIO_TOTALS_TEMPLATE})"
)

BUILT_IN_SCENARIO_KPIS = f"""
WITH {sql.USABLE_CTE},
optimistic AS ({sql.projected("bid_plans", "0.9", "1.15", "1.10")}),
conservative AS ({sql.projected("bid_plans", "0.5", "1", "1")})
SELECT scenario, unnest(['Cost', 'Revenue', 'Conversions', 'ROAS']) AS metric,
    unnest([cost, rev, conv, roas]) AS baseline,
    unnest([cost_pred, rev_pred, conv_pred, roas_pred]) AS recommended
FROM ({sql.expand_template("optimistic, conservative", _SCENARIO_KPIS_TEMPLATE, " UNION ALL ")})
"""

SCENARIO_SWEEP = f"""
WITH {_BASELINE_CTE},
assumed AS (
    SELECT *, unnest((SELECT list(bid_scenarios) FROM bid_scenarios), recursive := true)
    FROM bid_plans),
projected AS ({sql.projected("assumed", "elasticity", "vpc_bonus", "cvr_bonus")})
SELECT scenario, market, cost, rev, conv, cost_pred, rev_pred, conv_pred,
    rev_pred / {sql.floored("cost_pred")} AS roas_pred, {_LIFT_PCT} AS lift_pct
FROM (SELECT market, {sql.ACTUAL_SUMS} FROM baseline GROUP BY market)
JOIN (SELECT scenario, market, {sql.PROJECTED_SUMS} FROM projected GROUP BY scenario, market)
USING (market)
"""

_DIMENSION_LIFT_TEMPLATE = f"""
SELECT '$' AS dimension, $ AS segment, rev, rev_pred, rev_pred - rev AS lift_abs,
    {_LIFT_PCT} AS lift_pct, (row_number() OVER (ORDER BY lift_pct DESC, $))::INT AS lift_rank
FROM (SELECT $, {sql.ACTUAL_SUMS} FROM baseline GROUP BY $)
JOIN (SELECT $, {sql.PROJECTED_SUMS} FROM projected GROUP BY $) USING ($)"""

SEGMENT_LIFTS = f"""
WITH {_BASELINE_CTE}, {sql.PROJECTED_CTE}
{sql.expand_template("market, channel, device", _DIMENSION_LIFT_TEMPLATE, " UNION ALL ")}
"""

AD_GROUP_GAINS = f"""
WITH {sql.PROJECTED_CTE}
SELECT campaign, ad_group, n_plans, cost, rev, cost_pred, rev_pred, rev_pred - rev AS lift_abs,
    {_LIFT_PCT} AS lift_pct, lift_abs - (cost_pred - cost) AS net_gain,
    (row_number() OVER (PARTITION BY campaign ORDER BY net_gain DESC, ad_group))::INT AS gain_rank
FROM (
    SELECT campaign, ad_group, count(*) AS n_plans, {sql.ACTUAL_SUMS}, {sql.PROJECTED_SUMS}
    FROM projected WHERE campaign IS NOT NULL AND ad_group IS NOT NULL GROUP BY campaign, ad_group)
"""

LIFT_ATTRIBUTION = f"""
WITH {sql.PROJECTED_CTE}
SELECT market, channel, count(*) AS n_plans, sum(coalesce(rev_pred, 0) - revenue) AS lift_abs,
    sum(clicks * value_per_click_pred - revenue) AS from_prediction,
    sum((coalesce(clicks_pred, 0) - clicks) * value_per_click_pred) AS from_bids,
    sum(coalesce(clicks_pred, 0) * value_per_click_pred * 0.15) AS from_bonus,
    sum(cost_pred - cost) AS extra_cost
FROM projected WHERE market IS NOT NULL AND channel IS NOT NULL GROUP BY market, channel
"""

BUCKET_LIFTS = f"""
WITH {sql.PROJECTED_CTE},
buckets (bucket_no, bid_bucket, low, high) AS (VALUES
    (1, '0–5%', 0, 0.05), (2, '5–10%', 0.05, 0.10), (3, '10–20%', 0.10, 0.20),
    (4, '20–35%', 0.20, 0.35), (5, '35–50%', 0.35, 0.50), (6, '50%+', 0.50, 1.00))
SELECT bucket_no, bid_bucket, count(plan_id) AS n_plans, coalesce(sum(lift), 0) AS rev_lift,
    avg(lift) AS avg_lift
FROM buckets LEFT JOIN projected ON r - 1 > low::DOUBLE AND r - 1 <= high::DOUBLE
GROUP BY bucket_no, bid_bucket
"""

BID_INCREASE_PROFILE = f"""
WITH {_RAISED_CTE}
SELECT market, channel, 100 * avg(r - 1) AS avg_bid_change_pct, avg(lift) AS avg_rev_lift,
    count(*) AS n_plans, least(greatest(2 * count(*), 30), 400)::INT AS bubble_size
FROM raised GROUP BY market, channel
"""

MARKET_CHANNEL_CELLS = f"""
WITH {_RAISED_CTE},
means AS (SELECT market, channel, avg(lift) AS mean_lift FROM raised GROUP BY market, channel),
markets AS (
    SELECT market, (row_number() OVER (ORDER BY sum(mean_lift) DESC, market))::INT AS market_rank
    FROM means GROUP BY market),
grid AS (SELECT *, unnest((SELECT list(DISTINCT channel) FROM means)) AS channel FROM markets)
SELECT market, channel, coalesce(mean_lift, 0) AS avg_rev_lift, market_rank
FROM grid LEFT JOIN means USING (market, channel)
"""

TOP_SEGMENTS = f"""
WITH {_RAISED_CTE}
SELECT (row_number() OVER (ORDER BY sum(lift) DESC, market, channel, device))::INT AS place,
    market, channel, device, count(*) AS n_plans, sum(lift) AS rev_lift
FROM raised WHERE device IS NOT NULL
GROUP BY market, channel, device HAVING sum(lift) > 0 QUALIFY place <= 15
"""

BID_CHANGE_SCATTER = f"""
WITH {sql.PROJECTED_CTE}
SELECT plan_id, (r - 1) * 100 AS bid_change_percent, lift AS rev_change_abs
FROM projected WHERE r >= 0
"""

BID_CHANGE_DENSITY = f"""
SELECT least(greatest(floor(bid_change_percent / 5), -20), 20)::INT AS x_cell,
    least(greatest(floor(rev_change_abs / 50), -40), 40)::INT AS y_cell,
    count(*) AS n_plans, sum(rev_change_abs) AS rev_change
FROM ({BID_CHANGE_SCATTER}) GROUP BY x_cell, y_cell
"""

PROJECTION_ERRORS = f"""
WITH {sql.USABLE_CTE},
kept AS (
    SELECT * REPLACE ({sql.expand_template("cost, conversions, revenue", "coalesce($, 0) AS $")}),
        dense_rank() OVER (PARTITION BY {sql.PLACEMENT_COLUMNS} ORDER BY date) AS day_no
    FROM usable WHERE date IS NOT NULL AND {sql.expand_template(sql.PLACEMENT_COLUMNS, "$ IS NOT NULL", " AND ")}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY {sql.PLACEMENT_COLUMNS}, date)),
changes AS (
    SELECT scenario, b.clicks, b.cost, b.revenue, b.conversions, b.bid_old / a.bid_old AS r,
        a.clicks * pow(r, elasticity) AS c, a.cost * r AS cost_pred,
        c * value_per_click_pred * vpc_bonus AS rev_pred,
        c * a.conversions / greatest(a.clicks, 1e-6) * cvr_bonus AS conv_pred
    FROM kept AS a JOIN ({sql.deduplicate_estimates("DESC")}) USING (row_id)
    JOIN kept AS b USING ({sql.PLACEMENT_COLUMNS}), bid_scenarios
    WHERE b.day_no = a.day_no + 1 AND a.bid_old > 0 AND b.bid_old > 0 AND a.bid_old <> b.bid_old
        AND value_per_click_pred IS NOT NULL)
SELECT scenario, if(r > 1, 'raise', 'cut') AS direction, count(*) AS n_changes,
    sum(clicks::DOUBLE) AS clicks, sum(c) AS clicks_pred, sum(cost) AS cost,
    sum(cost_pred) AS cost_pred, sum(revenue) AS rev, sum(rev_pred) AS rev_pred,
    sum(conversions) AS conv, sum(conv_pred) AS conv_pred, avg(abs(rev_pred - revenue)) AS rev_mae
FROM changes GROUP BY ALL
"""
