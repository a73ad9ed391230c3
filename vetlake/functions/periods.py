"""The period that a search phrase such as "at the park last summer" refers to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vetlake.functions.binding import record
from vetlake.functions.text import translate

MONTHS = "january february march april may june july august september october november december".split()
# Start month of each Northern Hemisphere meteorological season. Each season lasts three months.
SEASON_START_MONTHS = {"spring": 3, "summer": 6, "autumn": 9, "fall": 9, "winter": 12}


def parse_period(phrase: Column, today: Column) -> Column:
    """Parse a lower-case phrase into a ``(taken_from, taken_to)`` struct, or null if it contains no period.

    Supports ``today`` and ``yesterday``; ``this`` or ``last`` with ``week``, ``month`` or ``year``; a month or
    season with a year, after ``last`` (the most recent to have ended) or after ``in`` or ``this`` (the most
    recent to have started); and ``in`` with a year.
    """
    start_months = {
        **{name: number for number, name in enumerate(MONTHS, 1)},
        **SEASON_START_MONTHS,
    }
    name_pattern = "|".join(start_months)

    def extract_first(pattern: str) -> Column:
        return F.get(F.regexp_extract_all(phrase, F.lit(rf"\b{pattern}\b"), 1), 0)

    def parse_offset(unit: str) -> Column:
        return translate(extract_first(f"(this|last) {unit}"), {"this": 0, "last": 1})

    def build_date_range(start: Column, end: Column) -> Column:
        return F.when(start.isNotNull(), record(taken_from=start, taken_to=end))

    def build_month_range(start: Column, n_months: Column | int) -> Column:
        return build_date_range(start, F.date_sub(F.add_months(start, n_months), 1))

    def count_months(name: Column) -> Column:
        return F.when(name.isin(*SEASON_START_MONTHS), 3).otherwise(1)

    def get_latest_period(name: Column, max_start: Column) -> Column:
        start = F.make_date(F.year(max_start), translate(name, start_months), F.lit(1))
        return build_month_range(
            F.when(start <= max_start, start).otherwise(F.add_months(start, -12)),
            count_months(name),
        )

    day = F.date_sub(
        today,
        translate(extract_first("(today|yesterday)"), {"today": 0, "yesterday": 1}),
    )
    week_start = F.date_sub(F.trunc(today, "week"), 7 * parse_offset("week"))
    period_name = extract_first(rf"({name_pattern}) [12]\d{{3}}")
    year = extract_first(rf"(?:{name_pattern}) ([12]\d{{3}})").cast("int")
    last_period_name = extract_first(f"last ({name_pattern})")
    return F.coalesce(
        build_date_range(day, day),
        build_date_range(week_start, F.date_add(week_start, 6)),
        build_month_range(
            F.add_months(F.trunc(today, "month"), -parse_offset("month")), 1
        ),
        build_month_range(
            F.make_date(year, translate(period_name, start_months), F.lit(1)),
            count_months(period_name),
        ),
        get_latest_period(
            last_period_name, F.add_months(today, -count_months(last_period_name))
        ),
        get_latest_period(extract_first(f"(?:in|in the|this) ({name_pattern})"), today),
        build_month_range(
            F.add_months(F.trunc(today, "year"), -12 * parse_offset("year")), 12
        ),
        build_month_range(
            F.make_date(
                extract_first(r"in ([12]\d{3})").cast("int"), F.lit(1), F.lit(1)
            ),
            12,
        ),
    )
