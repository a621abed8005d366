"""Date expressions for the planning calendar. All are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from promotide.domain import (
    NEW_ITEM_LEAD_DAYS,
    REPEAT_ITEM_CLASS,
    REPEAT_ITEM_LEAD_DAYS,
)

_SECONDS_PER_DAY = 86_400


def plan_start(plan: Column) -> Column:
    """Return the start date of a yyMM plan in year 20yy, or null unless it has four digits and a valid month."""
    month = plan % 100
    year = (plan / 100).cast("int") + 2000
    return F.when(
        plan.between(1000, 9999) & month.between(1, 12),
        F.make_date(year, month, F.lit(1)),
    )


def selection_cutoff(plan: Column, item_class: Column) -> Column:
    """Return the last date for which data is available when an item is selected for a plan."""
    lead_days = F.when(
        item_class == REPEAT_ITEM_CLASS, REPEAT_ITEM_LEAD_DAYS
    ).otherwise(NEW_ITEM_LEAD_DAYS)
    return F.date_sub(plan_start(plan), lead_days)


def next_possible_cutoff(day: Column) -> Column:
    """Return the earliest selection cutoff on or after ``day``, across all plans and item classes.

    Dates with the same result fall on the same side of every cutoff, so they can be pre-aggregated.
    A null date is treated as later than all cutoffs.
    """
    lead_times = (NEW_ITEM_LEAD_DAYS, REPEAT_ITEM_LEAD_DAYS)
    cutoffs = [
        F.date_sub(F.last_day(F.date_add(day, lead_days - 1)), lead_days - 1)
        for lead_days in lead_times
    ]
    return F.least(*cutoffs, F.lit(date.max))


def utc_month(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its calendar month in UTC."""
    epoch_day = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    return F.trunc(F.date_from_unix_date(epoch_day), "month")
