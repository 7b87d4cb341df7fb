"""DuckDB SQL reference implementations of the `history` queries."""

from bidwright.queries import inputs_sql as sql

_TOTAL_AGGS = f"""
    count(*) AS n_rows, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
    {sql.expand_template("cost, conversions, revenue", "coalesce(sum($), 0) AS $")}"""
_RATIO_EXPRS = """
    coalesce(clicks / nullif(impressions, 0), 0) AS ctr,
    coalesce(cost / nullif(clicks, 0), 0) AS cpc,
    coalesce(conversions / nullif(clicks, 0), 0) AS cvr,
    coalesce(cost / nullif(conversions, 0), 0) AS cpa,
    coalesce(revenue / nullif(cost, 0), 0) AS roas"""

DAILY_AGGREGATES = f"""
WITH {sql.USABLE_CTE}
SELECT *, {_RATIO_EXPRS} FROM (SELECT date, {_TOTAL_AGGS} FROM usable WHERE date IS NOT NULL GROUP BY date)
"""

SEGMENT_CUBE = f"""
WITH {sql.USABLE_CTE}
SELECT *, {_RATIO_EXPRS}
FROM (SELECT market, channel, device, {_TOTAL_AGGS} FROM usable GROUP BY CUBE (market, channel, device))
WHERE n_rows > 0
"""

SEASONAL_RESULTS = f"""
WITH {sql.USABLE_CTE},
dated AS (
    SELECT *, (isodow(date) >= 6)::INT AS is_weekend,
        CASE WHEN month(date) = 11 THEN 'BlackFridayWeek'
            WHEN month(date) = 12 THEN 'XmasShippingWindow'
            WHEN month(date) IN (1, 2) THEN 'ValentineWindow'
            WHEN month(date) = 3 THEN 'MothersDaySeason'
            WHEN month(date) IN (5, 6) THEN 'GraduationSeason'
            WHEN month(date) IN (7, 8) THEN 'SummerLull'
            ELSE 'none' END AS season
    FROM usable WHERE date IS NOT NULL),
seasons AS (
    SELECT channel, season, is_weekend, count(DISTINCT date) AS n_days,
        {sql.expand_template("cost, conversions, revenue", "coalesce(sum($), 0) AS $")}
    FROM dated GROUP BY channel, season, is_weekend),
channels AS (
    SELECT channel, sum(revenue) / count(DISTINCT date) AS usual FROM dated GROUP BY channel)
SELECT seasons.*, revenue / {sql.floored("cost")} AS roas, revenue / n_days AS revenue_per_day,
    CASE WHEN usual > 0 THEN revenue_per_day / usual END AS revenue_index
FROM seasons JOIN channels USING (channel)
"""

CAMPAIGN_TRENDS = f"""
WITH {sql.USABLE_CTE},
totals AS (
    SELECT campaign, date, {sql.ACTUAL_SUMS}
    FROM usable WHERE campaign IS NOT NULL AND date IS NOT NULL GROUP BY campaign, date)
SELECT *, {sql.expand_template("cost, rev, conv, roas", "avg($) OVER recent AS $_roll")},
    sum(rev) OVER (PARTITION BY campaign ORDER BY date) AS rev_cum
FROM (SELECT *, rev / {sql.floored("cost")} AS roas FROM totals)
WINDOW recent AS (PARTITION BY campaign ORDER BY date ROWS 6 PRECEDING)
"""

_TARGET_INPUTS = "date, campaign, cost, conversions, revenue, target_cpa, target_roas"

TARGET_ATTAINMENT = f"""
WITH {sql.USABLE_CTE}
SELECT *, CASE WHEN allowed_cost > 0 THEN cost / allowed_cost END AS cpa_index,
    CASE WHEN required_revenue > 0 THEN revenue / required_revenue END AS roas_index
FROM (
    SELECT campaign, date_trunc('month', date)::DATE AS month_start, count(*) AS n_rows,
        sum(cost) AS cost, sum(revenue) AS revenue, sum(conversions * target_cpa) AS allowed_cost,
        sum(cost * target_roas) AS required_revenue
    FROM usable WHERE {sql.expand_template(_TARGET_INPUTS, "$ IS NOT NULL", " AND ")}
    GROUP BY campaign, month_start)
"""

EXPERIMENT_DIFFERENCES = f"""
WITH {sql.USABLE_CTE},
arms AS (
    SELECT market, channel, experiment_group, count(*) AS n, avg(vpc) AS mean, var_samp(vpc) AS var
    FROM (SELECT *, (revenue + 1) / nullif(clicks + 1, 0) AS vpc FROM usable)
    WHERE vpc IS NOT NULL GROUP BY market, channel, experiment_group)
SELECT market, channel, c.n AS n_control, t.n AS n_treatment, c.mean AS vpc_control,
    t.mean AS vpc_treatment, t.mean - c.mean AS vpc_diff,
    sqrt(c.var / c.n + t.var / t.n) AS std_error
FROM arms c JOIN arms t USING (market, channel)
WHERE c.experiment_group = 'control' AND t.experiment_group = 'treatment'
"""

OBSERVED_ELASTICITIES = f"""
WITH {sql.USABLE_CTE},
centred AS (
    SELECT {sql.PLACEMENT_COLUMNS}, ln(bid_old) - avg(ln(bid_old)) OVER placement AS x,
        ln(clicks) - avg(ln(clicks)) OVER placement AS y
    FROM usable
    WHERE clicks > 0 AND bid_old > 0 AND {sql.expand_template(sql.PLACEMENT_COLUMNS, "$ IS NOT NULL", " AND ")}
    WINDOW placement AS (PARTITION BY {sql.PLACEMENT_COLUMNS})
    QUALIFY count(DISTINCT bid_old) OVER placement > 1)
SELECT market, channel, count(DISTINCT ({sql.PLACEMENT_COLUMNS})) AS n_placements, count(*) AS n_rows,
    sum(x * y) / sum(x * x) AS elasticity
FROM centred GROUP BY market, channel
"""
