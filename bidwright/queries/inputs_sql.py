"""Shared DuckDB SQL builders and common table expressions for the reference queries.

They favor readability over performance, using global sorts and unpartitioned windows, and share no
code with the Spark implementation.
"""

COMPLETE_PREDICATE = """
    market IS NOT NULL AND channel IS NOT NULL AND device IS NOT NULL
    AND impressions IS NOT NULL AND clicks IS NOT NULL"""

PLACEMENT_COLUMNS = "market, channel, device, campaign, ad_group, match_type"
TARGETING_COLUMNS = f"{PLACEMENT_COLUMNS}, query_theme, product_category"
STRING_COLUMNS = f"{TARGETING_COLUMNS}, season_flag, experiment_group"
DOUBLE_COLUMNS = (
    "cost, conversions, revenue, quality_score, bid_old, bid_cap_min, bid_cap_max, "
    "target_cpa, target_roas"
)
NUMERIC_COLUMNS = f"impressions, clicks, {DOUBLE_COLUMNS}"
CLIPPED_COLUMNS = "impressions, clicks, cost, revenue"


def expand_template(names: str, template: str, separator: str = ", ") -> str:
    """Substitute each comma-separated name for `$` in the template and join the results."""
    return separator.join(
        template.replace("$", name.strip()) for name in names.split(",")
    )


def nan_to_null(expr: str) -> str:
    """Convert NaN to null. `nullif` would be optimized away, as Parquet statistics exclude NaN."""
    return f"(CASE WHEN NOT isnan({expr}) THEN {expr} END)"


def floored(divisor: str) -> str:
    """Apply a lower bound of 1e-6 to a divisor to avoid division by zero."""
    return f"(CASE WHEN {divisor} < 1e-6 THEN 1e-6 ELSE {divisor} END)"


def clamp(expr: str, lower: str, upper: str) -> str:
    """Clamp an expression between two bounds. The result is null if any input is null."""
    all_not_null = f"{expr} IS NOT NULL AND {lower} IS NOT NULL AND {upper} IS NOT NULL"
    return (
        f"(CASE WHEN {all_not_null} THEN least(greatest({expr}, {lower}), {upper}) END)"
    )


def replace_nans_with_nulls(table: str) -> str:
    """Replace NaN with null in the double columns of a table with the snapshot schema."""
    return f"SELECT * REPLACE ({expand_template(DOUBLE_COLUMNS, nan_to_null('$') + ' AS $')}) FROM {table}"


def usable(table: str) -> str:
    """Select the snapshots that have all required fields, capping clicks at impressions."""
    return f"""
    SELECT * REPLACE (least(clicks, impressions) AS clicks)
    FROM ({replace_nans_with_nulls(table)}) WHERE {COMPLETE_PREDICATE}"""


def winsorize(table: str, reference_table: str) -> str:
    """Clip the four measures to the 1st and 99th percentiles of `reference_table`."""
    bound_template = (
        f"(SELECT quantile_cont($::DOUBLE, {{}}::DOUBLE) FROM {reference_table})"
    )
    clip_expr = f"least(greatest($::DOUBLE, {bound_template.format(0.01)}), {bound_template.format(0.99)})"
    measure_exprs = expand_template(
        CLIPPED_COLUMNS, f"CASE WHEN $ IS NOT NULL THEN {clip_expr} END AS $"
    )
    return f"SELECT * REPLACE ({measure_exprs}) FROM {table}"


def featured(table: str) -> str:
    """Add ratio and calendar features to a table of usable snapshots."""

    def ratio(numerator: str, divisor: str, scale: str) -> str:
        quotient = f"coalesce({numerator}::DOUBLE / nullif({divisor}, 0), 0)"
        return f"round_even({quotient} * {scale}, 0) / {scale}"

    def flag(condition: str) -> str:
        return f"CASE WHEN {condition} THEN 1 ELSE 0 END"

    return f"""
    SELECT *,
        {ratio("clicks", "impressions", "1e4")} AS ctr_calc,
        {ratio("cost", "clicks", "1e2")} AS cpc_calc,
        {ratio("conversions", "clicks", "1e4")} AS cvr_calc,
        {ratio("revenue", "cost", "1e2")} AS roas_calc,
        {ratio("cost", "conversions", "1e2")} AS cpa_calc,
        round_even((revenue + 1) / nullif(clicks + 1, 0) * 1e4, 0) / 1e4 AS value_per_click,
        (isodow(date) - 1)::INT AS dow,
        {flag("isodow(date) >= 6")} AS is_weekend,
        month(date)::INT AS month,
        {flag("month(date) = 11")} AS sf_BlackFridayWeek,
        {flag("month(date) = 12")} AS sf_XmasShippingWindow,
        {flag("month(date) IN (1, 2)")} AS sf_ValentineWindow,
        {flag("month(date) = 3")} AS sf_MothersDaySeason,
        {flag("month(date) IN (5, 6)")} AS sf_GraduationSeason,
        {flag("month(date) IN (7, 8)")} AS sf_SummerLull
    FROM {table}"""


def split(table: str) -> str:
    """Assign a 70/15/15 train/validation/test split, ordered by date and row_id."""
    return f"""
    SELECT *, CASE
        WHEN row_number() OVER in_time <= floor(count(*) OVER () * 0.70::DOUBLE) THEN 'train'
        WHEN row_number() OVER in_time <= floor(count(*) OVER () * 0.85::DOUBLE) THEN 'valid'
        ELSE 'test' END AS split
    FROM {table} WINDOW in_time AS (ORDER BY date NULLS LAST, row_id)"""


def deduplicate_estimates(sort_order: str) -> str:
    """Keep one estimate per row_id: the latest for `DESC`, the earliest for `ASC`."""
    return f"""
    SELECT row_id, estimate_id, {nan_to_null("value_per_click_pred")} AS value_per_click_pred
    FROM vpc_estimates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY estimate_id {sort_order}) = 1"""


def recommended(table: str, sort_order: str = "DESC") -> str:
    """Left join a feature table to the deduplicated estimates and apply the bid policy."""
    return f"""
    SELECT *,
        value_per_click AS value_per_click_current,
        value_per_click_pred / {floored("value_per_click")} AS ratio,
        {clamp("ratio", "0.8::DOUBLE", "1.2::DOUBLE")} AS ratio_capped,
        {clamp("bid_old * ratio_capped", "bid_cap_min", "bid_cap_max")} AS bid_new,
        (bid_new - bid_old) / {floored("bid_old")} AS change_pct
    FROM {table} LEFT JOIN ({deduplicate_estimates(sort_order)}) USING (row_id)"""


def projected(
    table: str,
    elasticity: str = "0.9",
    vpc_bonus: str = "1.15",
    cvr_bonus: str = "1.10",
) -> str:
    """Add the bid ratio `r` and projections to bid plans, filling missing numeric inputs with 0."""
    input_columns = (
        "clicks, cost, conversions, revenue, value_per_click_pred, bid_old, bid_new"
    )
    zero_fill_exprs = expand_template(
        input_columns, f"coalesce({nan_to_null('$::DOUBLE')}, 0) AS $"
    )
    return f"""
    SELECT *,
        bid_new / {floored("bid_old")} AS r,
        CASE WHEN r >= 0 THEN clicks * pow(r, {elasticity}::DOUBLE) END AS clicks_pred,
        cost * r AS cost_pred,
        clicks_pred * value_per_click_pred * {vpc_bonus}::DOUBLE AS rev_pred,
        clicks_pred * (conversions / {floored("clicks")}) * {cvr_bonus}::DOUBLE AS conv_pred,
        rev_pred - revenue AS lift
    FROM (SELECT * REPLACE ({zero_fill_exprs}) FROM {table})"""


ACTUAL_SUMS = """
    coalesce(sum(cost), 0) AS cost, coalesce(sum(revenue), 0) AS rev,
    coalesce(sum(conversions), 0) AS conv"""
PROJECTED_SUMS = expand_template(
    "cost_pred, rev_pred, conv_pred", "coalesce(sum($), 0) AS $"
)


def compare_daily(baseline_table: str, projected_table: str) -> str:
    """Join actual and projected daily totals, keeping only dates present in both tables."""
    return f"""
    SELECT date, cost, rev, conv, rev / {floored("cost")} AS roas,
        cost_pred, rev_pred, conv_pred, rev_pred / {floored("cost_pred")} AS roas_pred
    FROM (SELECT date, {ACTUAL_SUMS} FROM {baseline_table} GROUP BY date)
    JOIN (SELECT date, {PROJECTED_SUMS} FROM {projected_table} GROUP BY date) USING (date)"""


def aggregate_kpi_totals(daily_table: str) -> str:
    """Aggregate a daily comparison into a single row of KPI totals."""
    sum_exprs = expand_template(
        "cost, cost_pred, rev, rev_pred, conv, conv_pred", "coalesce(sum($), 0) AS $"
    )
    return f"""
    SELECT *, rev / {floored("cost")} AS roas, rev_pred / {floored("cost_pred")} AS roas_pred,
        rev_pred - rev AS rev_lift_abs, 100 * (rev_pred - rev) / {floored("rev")} AS rev_lift_pct
    FROM (SELECT count(*) AS n_days, {sum_exprs} FROM {daily_table})"""


USABLE_CTE = f"usable AS ({usable('ad_snapshots')})"
FEATURED_CTE = f"{USABLE_CTE}, featured AS ({featured('usable')})"
CLEANED_CTE = f"{FEATURED_CTE}, cleaned AS ({winsorize('featured', 'usable')})"
RECOMMENDED_CTE = f"{FEATURED_CTE}, recommended AS ({recommended('featured')})"
PROJECTED_CTE = f"projected AS ({projected('bid_plans')})"
CURRENT_VERSIONS_CTE = """current_versions AS (
    SELECT * FROM snapshot_updates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reported_at DESC, update_id DESC) = 1)
"""
