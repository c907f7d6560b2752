"""Text labels built from profile fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATE_TRIM_CHARS = " \t\r\n"
NAME_TRIM_CHARS = " \t\r\n\v\f"


def address_label(first: Column, last: Column, street: Column, city: Column,
                  state: Column) -> Column:
    """'First Last, street, city, state'; a NULL field is empty text and keeps its separators."""
    def blank(c: Column) -> Column:
        return F.coalesce(c, F.lit(""))
    return F.concat(blank(first), F.lit(" "), blank(last), F.lit(", "), blank(street),
                    F.lit(", "), blank(city), F.lit(", "), blank(state))


def normalized_state(state: Column) -> Column:
    """State for comparison: trimmed and upper-cased; empty becomes NULL."""
    s = F.upper(F.btrim(state, F.lit(STATE_TRIM_CHARS)))
    return F.when(s != F.lit(""), s)


def normalized_name(name: Column) -> Column:
    """Name for comparison: trimmed and lower-cased; empty becomes NULL."""
    s = F.lower(F.btrim(name, F.lit(NAME_TRIM_CHARS)))
    return F.when(s != F.lit(""), s)


def detail_entry(first: Column, state: Column, has_profile: Column) -> Column:
    """'first:state' for a profiled friend (NULL fields empty), 'null' for one without profile."""
    return F.when(has_profile, F.concat(F.coalesce(first, F.lit("")), F.lit(":"),
                                        F.coalesce(state, F.lit("")))).otherwise(F.lit("null"))


def bracket_list(entries: Column) -> Column:
    """'[e1, e2, ...]' from an array of strings."""
    return F.concat(F.lit("["), F.array_join(entries, ", "), F.lit("]"))
