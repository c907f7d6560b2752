"""Birth-date parsing and completed-years age arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Birth dates are written month/day/year: one or two digits for month and
# day, four for the year, nothing else around them.
BIRTH_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
BIRTH_DATE_FORMAT = "M/d/yyyy"

# The date the published figures take ages on.
DEFAULT_AS_OF = dt.date(2023, 2, 28)


def parse_birth_date(text: Column) -> Column:
    """The date named by an exact M/d/yyyy text, else NULL (bad days and 29 Feb of common years too)."""
    return F.when(text.rlike(BIRTH_DATE_PATTERN),
                  F.try_to_date(text, BIRTH_DATE_FORMAT))


def as_of_column(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def completed_years(birth: Column, as_of: Column) -> Column:
    """Age in completed years on as_of.

    The age is the largest n with birth + n years on or before as_of, where
    29 February plus n years lands on 28 February in common years (what
    add_months does). A birth after as_of gives minus the completed years
    from as_of to the birth, so 0 within a year.
    """
    span = F.year(as_of) - F.year(birth)
    past = span - F.when(F.add_months(birth, span * 12) > as_of, 1).otherwise(0)
    ahead = -span - F.when(F.add_months(as_of, -span * 12) > birth, 1).otherwise(0)
    return F.when(birth <= as_of, past).otherwise(-ahead).cast("int")
