"""DuckDB SQL equivalents of the exact queries in `quality`."""

from bidwright.queries import inputs_sql as sql

_RAW_CTE = f"raw AS ({sql.replace_nans_with_nulls('ad_snapshots')})"

_NUMERIC_STATS_TEMPLATE = """
SELECT '$' AS column_name, lower(typeof(min($))) AS data_type, count(*) AS n_rows,
    count(*) - count($) AS n_missing, avg($) AS mean_value, stddev_samp($) AS stddev_value,
    min($)::DOUBLE AS min_value, max($)::DOUBLE AS max_value,
    NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text
FROM raw"""
_TEXT_STATS_TEMPLATE = """
SELECT '$', replace(lower(typeof(min($))), 'varchar', 'string'), count(*), count(*) - count($),
    NULL, NULL, NULL, NULL, min($)::VARCHAR, max($)::VARCHAR
FROM raw"""

COLUMN_STATISTICS = f"""
WITH {_RAW_CTE}
{sql.expand_template(sql.NUMERIC_COLUMNS, _NUMERIC_STATS_TEMPLATE, " UNION ALL ")}
UNION ALL {sql.expand_template("date, " + sql.STRING_COLUMNS, _TEXT_STATS_TEMPLATE, " UNION ALL ")}
"""

CLEANING_COUNTS = f"""
WITH {_RAW_CTE}
SELECT count(*) AS n_loaded, count(*) FILTER (clicks > impressions) AS n_clicks_over,
    n_clicks_over > 0 AS has_violations, count(*) FILTER (NOT kept) AS n_dropped,
    count(*) FILTER (kept) AS n_kept, count(*) FILTER (kept AND date IS NULL) AS n_undated,
    count(*) FILTER (kept AND revenue IS NULL) AS n_no_revenue,
    floor(n_kept * 0.70::DOUBLE)::BIGINT AS n_train,
    floor(n_kept * 0.85::DOUBLE)::BIGINT - n_train AS n_valid,
    n_kept - n_train - n_valid AS n_test
FROM (SELECT *, {sql.COMPLETE_PREDICATE} AS kept FROM raw)
"""

DUPLICATE_SNAPSHOTS = f"""
WITH {_RAW_CTE},
marked AS (
    SELECT *, row_id < max(row_id) OVER (PARTITION BY date, {sql.PLACEMENT_COLUMNS}) AS surplus
    FROM raw WHERE {sql.expand_template("date, " + sql.PLACEMENT_COLUMNS, "$ IS NOT NULL", " AND ")})
SELECT date, {sql.PLACEMENT_COLUMNS}, count(*) AS n_rows,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    count(DISTINCT (impressions, clicks, cost, conversions, revenue)) > 1 AS figures_differ,
    coalesce(sum(cost) FILTER (surplus), 0) AS surplus_cost
FROM marked GROUP BY date, {sql.PLACEMENT_COLUMNS} HAVING count(*) > 1
"""

ESTIMATE_JOIN_ISSUES = f"""
WITH latest AS ({sql.deduplicate_estimates("DESC")}),
counted AS (SELECT row_id, count(DISTINCT estimate_id) AS n FROM vpc_estimates GROUP BY row_id),
snapshots AS (SELECT row_id, {sql.COMPLETE_PREDICATE} AS complete FROM ad_snapshots)
SELECT row_id,
    CASE WHEN complete AND estimate_id IS NULL THEN 'unscored'
        WHEN complete AND value_per_click_pred IS NULL THEN 'unusable'
        WHEN NOT complete AND estimate_id IS NOT NULL THEN 'dropped'
        WHEN complete IS NULL THEN 'unknown' END AS problem,
    coalesce(n, 0) AS n_estimates, estimate_id
FROM latest JOIN counted USING (row_id) FULL JOIN snapshots USING (row_id)
WHERE problem IS NOT NULL
"""

_SCORED_CTE = f"""{sql.FEATURED_CTE},
scored AS (
    SELECT *, value_per_click_pred - value_per_click AS miss
    FROM ({sql.split("featured")}) JOIN ({sql.deduplicate_estimates("DESC")}) USING (row_id)
    WHERE miss IS NOT NULL)"""
_R2 = """
    CASE WHEN count(miss) < 2 THEN NULL
        WHEN count(DISTINCT value_per_click) = 1 THEN bool_and(miss = 0)::DOUBLE
        ELSE 1 - sum(miss * miss) / (var_pop(value_per_click) * count(miss)) END"""

ACCURACY_BY_SPLIT = f"""
WITH {_SCORED_CTE}
SELECT split, count(miss) AS n_scored, avg(abs(miss)) AS mae, {_R2} AS r2
FROM (SELECT unnest(['train', 'valid', 'test']) AS split) LEFT JOIN scored USING (split)
GROUP BY split
"""

_SEGMENT_ERROR_TEMPLATE = f"""
SELECT '$' AS dimension, $ AS segment, count(*) AS n_scored, avg(abs(miss)) AS mae,
    avg(miss) AS bias, {_R2} AS r2
FROM scored WHERE $ IS NOT NULL GROUP BY $"""

ERROR_BY_SEGMENT = f"""
WITH {_SCORED_CTE}
{sql.expand_template("market, channel, device, campaign", _SEGMENT_ERROR_TEMPLATE, " UNION ALL ")}
"""

CALIBRATION_BANDS = f"""
WITH {_SCORED_CTE},
tenths AS (
    SELECT sorted, (len(sorted) - 1) * (unnest(range(1, 10)) / 1e1) AS place
    FROM (SELECT list(value_per_click_pred ORDER BY value_per_click_pred) AS sorted FROM scored)),
edges AS (
    SELECT sorted[floor(place)::BIGINT + 1] AS below, sorted[ceil(place)::BIGINT + 1] AS above,
        below + (above - below) * (place - floor(place)) AS edge
    FROM tenths)
SELECT (1 + len(list_filter(all_edges, lambda edge: value_per_click_pred > edge)))::INT AS band,
    count(*) AS n_scored, min(value_per_click_pred) AS lowest_pred,
    max(value_per_click_pred) AS highest_pred, avg(value_per_click_pred) AS mean_pred,
    avg(value_per_click) AS mean_actual, avg(abs(miss)) AS mae
FROM (SELECT *, (SELECT list(edge) FROM edges) AS all_edges FROM scored) GROUP BY band
"""
