"""DuckDB SQL equivalents of the queries in `revisions`, written as full rebuilds."""

from bidwright.queries import inputs_sql as sql

_MERGED_CTE = f"""{sql.CURRENT_VERSIONS_CTE},
merged AS (
    SELECT row_id, 'kept' AS action, NULL::BIGINT AS update_id, * EXCLUDE (row_id)
    FROM ad_snapshots WHERE row_id NOT IN (SELECT row_id FROM current_versions)
    UNION ALL
    SELECT row_id,
        CASE WHEN row_id IN (SELECT row_id FROM ad_snapshots) THEN 'updated' ELSE 'inserted' END,
        update_id, * EXCLUDE (row_id, update_id, reported_at)
    FROM current_versions)"""

MERGED_SNAPSHOTS = f"WITH {_MERGED_CTE} {sql.replace_nans_with_nulls('merged')}"

REFRESHED_TOTALS = f"""
WITH {_MERGED_CTE},
touched AS (
    SELECT date FROM current_versions
    UNION SELECT date FROM ad_snapshots WHERE row_id IN (SELECT row_id FROM current_versions))
SELECT date, market, count(*) AS n_rows,
    {sql.expand_template("cost, conversions, revenue", "coalesce(sum($), 0) AS $")},
    date IN (SELECT date FROM touched WHERE date IS NOT NULL) AS refreshed
FROM ({sql.usable("merged")}) WHERE date IS NOT NULL GROUP BY date, market
"""

CHANGED_BIDS = f"""
WITH {sql.FEATURED_CTE},
compared AS (
    SELECT row_id, earlier.campaign, earlier.bid_new AS bid_before, later.bid_new AS bid_after
    FROM ({sql.recommended("featured", "ASC")}) earlier
    JOIN ({sql.recommended("featured", "DESC")}) later USING (row_id))
SELECT row_id, campaign,
    CASE WHEN bid_before IS NULL AND bid_after IS NOT NULL THEN 'added'
        WHEN bid_before IS NOT NULL AND bid_after IS NULL THEN 'withdrawn'
        WHEN bid_after > bid_before + 1e-9 THEN 'raised'
        WHEN bid_after < bid_before - 1e-9 THEN 'lowered' END AS change,
    bid_before, bid_after
FROM compared WHERE change IS NOT NULL
"""
