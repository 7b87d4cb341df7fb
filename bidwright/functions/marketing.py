"""Marketing ratios and calendar features of a campaign snapshot."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidwright.functions.numeric import floored_ratio, ratio_or_zero, round_half_even

# Ratio name -> (numerator, divisor, decimal places for row-level values).
RATIOS = {
    "ctr": ("clicks", "impressions", 4),
    "cpc": ("cost", "clicks", 2),
    "cvr": ("conversions", "clicks", 4),
    "roas": ("revenue", "cost", 2),
    "cpa": ("cost", "conversions", 2),
}
VALUE_PER_CLICK_DECIMALS = 4

# Shopping season -> the full calendar months it covers.
SEASON_MONTHS = {
    "BlackFridayWeek": (11,),
    "XmasShippingWindow": (12,),
    "ValentineWindow": (1, 2),
    "MothersDaySeason": (3,),
    "GraduationSeason": (5, 6),
    "SummerLull": (7, 8),
}
NO_SEASON = "none"
SATURDAY = 5

RATIO_FEATURES = (*(f"{name}_calc" for name in RATIOS), "value_per_click")
CALENDAR_FEATURES = (
    "dow",
    "is_weekend",
    "month",
    *(f"sf_{name}" for name in SEASON_MONTHS),
)
DERIVED_FEATURES = (*RATIO_FEATURES, *CALENDAR_FEATURES)


def marketing_ratios() -> dict[str, Column]:
    """Return the five unrounded ratios, for either row-level or aggregated measure columns."""
    return {
        name: ratio_or_zero(numerator, divisor)
        for name, (numerator, divisor, _) in RATIOS.items()
    }


def value_per_click() -> Column:
    """Return revenue per click, with add-one smoothing so it is defined on zero-click days."""
    return F.try_divide(F.col("revenue") + 1.0, F.col("clicks") + 1.0)


def rounded_value_per_click() -> Column:
    """Return `value_per_click` at the precision used for storage, training and bidding."""
    return round_half_even(value_per_click(), VALUE_PER_CLICK_DECIMALS)


def ratio_features() -> dict[str, Column]:
    """Return the rounded row-level ratios, keyed by the names in `RATIO_FEATURES`."""
    features = {
        f"{name}_calc": round_half_even(ratio_or_zero(numerator, divisor), decimals)
        for name, (numerator, divisor, decimals) in RATIOS.items()
    }
    return {**features, "value_per_click": rounded_value_per_click()}


def lift_percent() -> Column:
    """Return the percentage lift of `rev_pred` over `rev`."""
    return 100.0 * floored_ratio(F.col("rev_pred") - F.col("rev"), "rev")


def weekend_flag(date: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days and null dates."""
    return _to_flag(F.weekday(date) >= SATURDAY)


def season_name(date: Column) -> Column:
    """Return the shopping season that a date falls in, or `NO_SEASON`."""
    matches = [
        F.when(F.month(date).isin(*months), name)
        for name, months in SEASON_MONTHS.items()
    ]
    return F.coalesce(*matches, F.lit(NO_SEASON))


def calendar_features(date: Column) -> dict[str, Column]:
    """Return weekday (Monday is 0), month and flags, keyed by the names in `CALENDAR_FEATURES`."""
    month = F.month(date)
    return {
        "dow": F.weekday(date),
        "is_weekend": weekend_flag(date),
        "month": month,
        **{
            f"sf_{name}": _to_flag(month.isin(*months))
            for name, months in SEASON_MONTHS.items()
        },
    }


def _to_flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)
