"""DuckDB SQL equivalents of the queries in `stages` that do not require a trained model."""

from bidwright.queries import inputs_sql as sql
from bidwright.queries.loading_sql import TYPED_CTE

_SPLITS_CTE = f"{sql.CLEANED_CTE}, splits AS ({sql.split('cleaned')})"
_TEST_BIDS_CTE = f"""{_SPLITS_CTE},
test_rows AS (FROM splits WHERE split = 'test'),
test_bids AS ({sql.recommended("test_rows")})"""
_DAILY_CTE = f"""{_TEST_BIDS_CTE},
projected AS ({sql.projected("test_bids")}),
daily AS ({sql.compare_daily("cleaned", "projected")})"""

CLEANED_SNAPSHOTS = f"WITH {sql.CLEANED_CTE} SELECT * FROM cleaned"

CLEANED_EXPORTS = f"""
WITH {TYPED_CTE},
usable AS ({sql.usable("typed")}),
featured AS ({sql.featured("usable")})
SELECT * EXCLUDE (accepted) FROM ({sql.winsorize("featured", "usable")})
"""

SPLIT_ROWS = f"""
WITH {_SPLITS_CTE}
SELECT row_id, split, * EXCLUDE (row_id, split, date, value_per_click, roas_calc),
    value_per_click, roas_calc
FROM splits
"""

TEST_PERIOD_RECOMMENDATIONS = f"""
WITH {_TEST_BIDS_CTE}
SELECT row_id, date, {sql.TARGETING_COLUMNS}, impressions, clicks, cost, conversions, revenue,
    value_per_click_current, value_per_click_pred, bid_old, bid_cap_min, bid_cap_max,
    ratio_capped, bid_new, change_pct
FROM test_bids
"""

RECOMMENDATION_KPIS = f"""
WITH {_DAILY_CTE}
SELECT 'optimistic' AS scenario, * FROM ({sql.aggregate_kpi_totals("daily")})
"""

_CONTROL_TOTALS = """
    count(*) AS n_rows, count(DISTINCT row_id) AS n_keys, coalesce(sum(revenue), 0) AS revenue"""
_SPLIT_TOTALS_TEMPLATE = (
    f"UNION ALL SELECT '$', {_CONTROL_TOTALS} FROM splits WHERE split = '$'"
)

RUN_CONTROL_TOTALS = f"""
WITH {_DAILY_CTE}
SELECT 'cleaned' AS stored_output, {_CONTROL_TOTALS} FROM cleaned
{sql.expand_template("train, valid, test", _SPLIT_TOTALS_TEMPLATE, " ")}
UNION ALL SELECT 'recommendations', {_CONTROL_TOTALS} FROM test_bids
UNION ALL SELECT 'daily', count(*), count(DISTINCT date), coalesce(sum(rev), 0) FROM daily
"""

SPLIT_CONTROL_TOTALS = f"""
WITH {_SPLITS_CTE}
SELECT split, count(row_id) AS n_feature_rows, count(row_id) AS n_label_rows,
    count(DISTINCT campaign) AS n_campaigns,
    coalesce(sum(length(campaign)), 0)::BIGINT AS campaign_chars,
    count(row_id) - count(cost) AS n_null_cost,
    count(row_id) - count(value_per_click) AS n_null_label,
    coalesce(sum(cost), 0) AS cost_sum, coalesce(sum(value_per_click), 0) AS label_sum
FROM (SELECT unnest(['train', 'valid', 'test']) AS split) LEFT JOIN splits USING (split)
GROUP BY split
"""
