"""DuckDB reference SQL for the queries in `preparation` that have exact results."""

from bidwright.queries import inputs_sql as sql

_SPLITS_CTE = f"{sql.USABLE_CTE}, splits AS ({sql.split('usable')})"

_CLIPPING_EFFECT_TEMPLATE = """
SELECT '$' AS measure, count($) AS n_values, min(low) AS lower_bound, min(high) AS upper_bound,
    count(*) FILTER ($ < low - 1e-6) AS n_below, count(*) FILTER ($ > high + 1e-6) AS n_above,
    coalesce(sum($::DOUBLE), 0) AS total_before,
    coalesce(sum(least(greatest($, low), high)), 0) AS total_after
FROM (
    SELECT $, quantile_cont($::DOUBLE, 0.01::DOUBLE) OVER () AS low,
        quantile_cont($::DOUBLE, 0.99::DOUBLE) OVER () AS high
    FROM usable WHERE $ IS NOT NULL)"""

CLIPPING_EFFECT = f"WITH {sql.USABLE_CTE} {sql.expand_template(sql.CLIPPED_COLUMNS, _CLIPPING_EFFECT_TEMPLATE, ' UNION ALL ')}"

_CAMPAIGN_BOUNDS_TEMPLATE = (
    "quantile_cont($::DOUBLE, [0.01, 0.99]::DOUBLE[]) AS $_bounds"
)

CLIPPED_PER_CAMPAIGN = f"""
WITH {sql.USABLE_CTE},
bounds AS (SELECT campaign, {sql.expand_template(sql.CLIPPED_COLUMNS, _CAMPAIGN_BOUNDS_TEMPLATE)} FROM usable GROUP BY campaign)
SELECT row_id, usable.campaign,
    {sql.expand_template(sql.CLIPPED_COLUMNS, sql.clamp("$", "$_bounds[1]", "$_bounds[2]") + " AS $")}
FROM usable JOIN bounds ON usable.campaign IS NOT DISTINCT FROM bounds.campaign
"""

WHOLE_DATE_SPLIT = f"""
WITH {sql.USABLE_CTE},
splits AS (
    SELECT row_id, date, CASE WHEN date IS NULL THEN 'test'
        WHEN count(*) OVER so_far <= floor(count(*) OVER () * 0.70::DOUBLE) THEN 'train'
        WHEN count(*) OVER so_far <= floor(count(*) OVER () * 0.85::DOUBLE) THEN 'valid'
        ELSE 'test' END AS split, {sql.CLIPPED_COLUMNS}
    FROM usable WINDOW so_far AS (ORDER BY date NULLS LAST)),
train AS (FROM splits WHERE split = 'train')
{sql.winsorize("splits", "train")}
"""

_CATEGORIES_CTE = f"""{_SPLITS_CTE},
categories AS (
    SELECT row_id, split, unnest(range(10)) AS column_no,
        unnest([{sql.expand_template(sql.STRING_COLUMNS, "'$'")}]) AS column_name, unnest([{sql.STRING_COLUMNS}]) AS level
    FROM splits),
slots AS (
    SELECT *, (row_number() OVER (ORDER BY column_no, level NULLS LAST) - 1)::INT AS slot
    FROM (SELECT DISTINCT column_no, column_name, level FROM categories WHERE split = 'train')),
encoded AS (
    SELECT categories.*, slot FROM categories LEFT JOIN slots
    ON categories.column_no = slots.column_no AND categories.level IS NOT DISTINCT FROM slots.level)
"""

ONE_HOT_INDICES = f"""
WITH {_CATEGORIES_CTE}
SELECT row_id, split, coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots,
    (SELECT count(*) FROM slots)::INT AS n_slots
FROM encoded GROUP BY row_id, split
"""

UNSEEN_CATEGORIES = f"""
WITH {_CATEGORIES_CTE},
wanted AS (
    SELECT split, unnest([{sql.expand_template(sql.STRING_COLUMNS, "'$'")}]) AS column_name
    FROM (SELECT unnest(['valid', 'test']) AS split))
SELECT split, column_name,
    (SELECT count(*) FROM slots WHERE slots.column_name = wanted.column_name) AS n_train_levels,
    count(row_id) AS n_rows,
    count(DISTINCT [level]) FILTER (row_id IS NOT NULL AND slot IS NULL) AS n_unseen_levels,
    count(row_id) FILTER (slot IS NULL) AS n_unseen_rows
FROM wanted LEFT JOIN encoded USING (split, column_name)
GROUP BY split, column_name
"""

_COLUMN_STATS_TEMPLATE = """
SELECT split, '$' AS column_name, count($) AS n_values, avg($) AS mean_value,
    stddev_samp($) AS stddev_value, count(DISTINCT $) > 1 AS varies
FROM (SELECT unnest(['train', 'valid', 'test']) AS split) LEFT JOIN splits USING (split)
GROUP BY split"""

FEATURE_DRIFT = f"""
WITH {_SPLITS_CTE},
summaries AS ({sql.expand_template(sql.NUMERIC_COLUMNS, _COLUMN_STATS_TEMPLATE, " UNION ALL ")})
SELECT own.* EXCLUDE (varies),
    CASE WHEN train.varies THEN (own.mean_value - train.mean_value) / train.stddev_value END
        AS drift
FROM summaries own JOIN summaries train
ON own.column_name = train.column_name AND train.split = 'train'
"""
