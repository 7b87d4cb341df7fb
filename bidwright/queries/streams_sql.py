"""DuckDB SQL batch equivalents for the final results of the exact queries in `streams`."""

from bidwright.queries import inputs_sql as sql
from bidwright.queries.loading_sql import TYPED_CTE

_MESSAGES_CTE = "messages AS (SELECT DISTINCT ON (update_id) * FROM snapshot_updates)"

EXPORT_LEDGER = f"""
WITH {TYPED_CTE}
SELECT file_name, count(line_no) AS n_records, count(*) FILTER (NOT accepted) AS n_rejected,
    count(*) FILTER (kept) AS n_kept,
    min(date) FILTER (kept) AS first_date, max(date) FILTER (kept) AS last_date,
    coalesce(sum(cost) FILTER (kept), 0) AS cost, coalesce(sum(revenue) FILTER (kept), 0) AS revenue
FROM headers LEFT JOIN (SELECT *, {sql.COMPLETE_PREDICATE} AS kept FROM typed) USING (file_name)
GROUP BY file_name
"""

CLEANED_MESSAGES = f"""
WITH {sql.USABLE_CTE}, {_MESSAGES_CTE},
usable_messages AS ({sql.usable("messages")}),
featured AS ({sql.featured("usable_messages")})
SELECT * EXCLUDE (reported_at) FROM ({sql.winsorize("featured", "usable")})
"""

CURRENT_DAILY_TOTALS = f"""
WITH {sql.CURRENT_VERSIONS_CTE}
SELECT *, rev / {sql.floored("cost")} AS roas
FROM (
    SELECT date, market, count(*) AS n_rows, {sql.ACTUAL_SUMS}
    FROM ({sql.usable("current_versions")}) WHERE date IS NOT NULL GROUP BY date, market)
"""

FEED_QUALITY = f"""
SELECT report_day, count(*) AS n_deliveries, count(DISTINCT update_id) AS n_messages,
    count(DISTINCT update_id) FILTER (clicks > impressions) AS n_clicks_over,
    count(DISTINCT update_id) FILTER (NOT ({sql.COMPLETE_PREDICATE})) AS n_incomplete,
    count(DISTINCT update_id) FILTER (date IS NULL) AS n_undated,
    count(DISTINCT update_id) FILTER (report_day - date > 3) AS n_late
FROM (SELECT *, make_timestamp(epoch_us(reported_at))::DATE AS report_day FROM snapshot_updates)
GROUP BY report_day
"""

CURRENT_BIDS = f"""
WITH {sql.CURRENT_VERSIONS_CTE},
usable AS ({sql.usable("current_versions")}),
featured AS ({sql.featured("usable")})
SELECT row_id, update_id, estimate_id, bid_old, ratio_capped, bid_new, change_pct
FROM ({sql.recommended("featured")}) WHERE estimate_id IS NOT NULL
"""

PLAN_LIFTS = f"""
WITH {sql.PROJECTED_CTE}
SELECT * EXCLUDE (conv, conv_pred), 100 * (rev_pred - rev) / {sql.floored("rev")} AS lift_pct
FROM (
    SELECT market, channel, count(*) AS n_plans, count(*) FILTER (r > 1) AS n_raised,
        {sql.ACTUAL_SUMS}, {sql.PROJECTED_SUMS}
    FROM projected WHERE market IS NOT NULL AND channel IS NOT NULL GROUP BY market, channel)
"""
