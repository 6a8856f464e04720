"""Date parsing and age calculation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date with optional zero padding. Return null for invalid dates or other formats."""
    return F.when(
        text.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), text.try_cast("date")
    )


def age_in_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age in whole years on `as_of_date`. In non-leap years, a 29 February birthday falls on 1 March."""

    def to_yyyymmdd(date_col: Column) -> Column:
        return (
            F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
        )

    return F.floor((to_yyyymmdd(as_of_date) - to_yyyymmdd(birth_date)) / 10_000)
