"""Parsing rules for the raw, all-text extracts.

Every rule is a built-in Spark expression so it stays inside whole-stage codegen.
Parsing is strict for dates and hours and lenient for scores: a value that does
not parse becomes NULL, and the quarantine operators report the non-blank ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date must be written exactly as ISO yyyy-MM-dd and name a real calendar day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A whole number of hours: digits only, once outer spaces are removed.
WHOLE_NUMBER_PATTERN = r"^[0-9]+\z"
# A plain decimal number, optionally signed, with an optional exponent.
# Text such as NaN, Infinity, '1.5d' or tab-padded digits is not a number here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

COMPLETED = "completed"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """The empty string becomes NULL; anything else, spaces included, is kept."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def trim_spaces(c: Column | str) -> Column:
    """Removes leading and trailing space characters only; tabs stay."""
    return F.trim(_col(c))


def normalize_label(c: Column | str) -> Column:
    """Canonical spelling of a free-text label such as a department.

    Outer spaces are removed (tabs and inner spaces stay), then every letter is
    lower-cased and each character that is first or follows a space is
    upper-cased. The empty string becomes NULL.
    """
    cleaned = F.initcap(trim_spaces(c))
    return F.when(cleaned == F.lit(""), F.lit(None).cast("string")).otherwise(cleaned)


# The patterns below never match the empty string, so blank text parses to NULL
# without a separate blank-to-NULL step.


def _is_blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def parse_iso_date(c: Column | str) -> Column:
    """ISO yyyy-MM-dd text to a date; NULL when blank or not a valid day.

    The pattern admits only the exact ISO shape; the cast then rejects days that
    do not exist (such as 2019-02-30). A cast is much cheaper than a formatter.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def is_bad_date(c: Column | str) -> Column:
    """True for non-blank text that is not a valid ISO date; NULL/empty are fine."""
    c = _col(c)
    return ~_is_blank(c) & parse_iso_date(c).isNull()


def parse_score(c: Column | str) -> Column:
    """Score text trimmed of spaces to a double; NULL when not a plain number."""
    t = trim_spaces(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_bad_score(c: Column | str) -> Column:
    c = _col(c)
    return ~_is_blank(c) & parse_score(c).isNull()


def parse_hours(c: Column | str) -> Column:
    """Hours text trimmed of spaces to an int when it is digits only, else NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("int"))


def is_bad_hours(c: Column | str) -> Column:
    c = _col(c)
    return ~_is_blank(c) & ~trim_spaces(c).rlike(WHOLE_NUMBER_PATTERN)


def reconcile_status(status: Column | str, completed_date: Column | str) -> Column:
    """A completion date forces 'completed'; otherwise the sent status stands.

    The rule only promotes: a dateless 'completed' stays, other spellings keep
    their case, and NULL stays NULL.
    """
    return F.when(_col(completed_date).isNotNull(), F.lit(COMPLETED)).otherwise(_col(status))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from start to end; negative when reversed, NULL if either is."""
    return F.datediff(_col(end), _col(start)).cast("int")


def nulls_last(c: Column | str, descending: bool = False) -> list[Column]:
    """Sort-key fields that order ``c`` with NULLs last inside a struct minimum.

    ``min(struct(...))`` orders NULL first, so each key contributes an is-null
    flag followed by the value (negated for a descending key).
    """
    c = _col(c)
    return [c.isNull(), (-c) if descending else c]
