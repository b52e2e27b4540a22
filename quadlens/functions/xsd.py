"""XML Schema 1.1 lexical checks for typed literals, as column expressions.

The checked datatypes are integer, decimal, double, boolean, date, dateTime and gYear. A text is
checked after removing leading and trailing XML white space (space, tab, LF, CR). Dates must be
real calendar days (leap years included); hours run 00-23, with 24:00:00 allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

XSD = "http://www.w3.org/2001/XMLSchema#"
CHECKED = ("integer", "decimal", "double", "boolean", "date", "dateTime", "gYear")
NUMERIC = ("integer", "decimal", "double")

_TZ = r"(?:Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))"
_YEAR = r"-?(?:[1-9][0-9]{3,}|0[0-9]{3})"
INTEGER_RE = r"^[+-]?[0-9]+\z"
DECIMAL_RE = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
DOUBLE_RE = r"^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?INF|NaN)\z"
BOOLEAN_RE = r"^(?:true|false|1|0)\z"
DATE_RE = r"^(" + _YEAR + r")-([0-9]{2})-([0-9]{2})" + _TZ + r"?\z"
DATETIME_RE = (
    r"^(" + _YEAR + r")-([0-9]{2})-([0-9]{2})T"
    r"(?:(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?|24:00:00(?:\.0+)?)"
    + _TZ + r"?\z"
)
GYEAR_RE = r"^" + _YEAR + _TZ + r"?\z"


def xml_trim(text: Column) -> Column:
    return F.regexp_replace(text, r"^[ \t\n\r]+|[ \t\n\r]+\z", "")


def _real_day(text: Column, pattern: str) -> Column:
    """The year, month and day captured by ``pattern`` form a real calendar day."""
    year = F.regexp_extract(text, pattern, 1)
    # Only the last four digits matter for the leap-year rule.
    y = F.substring(year, -4, 4).cast("int")
    m = F.regexp_extract(text, pattern, 2).cast("int")
    d = F.regexp_extract(text, pattern, 3).cast("int")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days = (
        F.when(m.isin(1, 3, 5, 7, 8, 10, 12), 31)
        .when(m.isin(4, 6, 9, 11), 30)
        .when(m == 2, F.when(leap, 29).otherwise(28))
        .otherwise(0)
    )
    return (m >= 1) & (m <= 12) & (d >= 1) & (d <= days)


def is_valid_lexical(text: Column, datatype: Column) -> Column:
    """True when ``text`` is in the lexical space of ``datatype``; null for unchecked types."""
    t = xml_trim(text)
    local = F.substring(datatype, len(XSD) + 1, 64)
    checked = datatype.startswith(XSD) & local.isin(*CHECKED)
    valid = (
        F.when(local == "integer", t.rlike(INTEGER_RE))
        .when(local == "decimal", t.rlike(DECIMAL_RE))
        .when(local == "double", t.rlike(DOUBLE_RE))
        .when(local == "boolean", t.rlike(BOOLEAN_RE))
        .when(local == "date", t.rlike(DATE_RE) & _real_day(t, DATE_RE))
        .when(local == "dateTime", t.rlike(DATETIME_RE) & _real_day(t, DATETIME_RE))
        .when(local == "gYear", t.rlike(GYEAR_RE))
    )
    return F.when(checked, valid)


def numeric_value(text: Column) -> Column:
    """A valid numeric lexical form read as a double (INF, -INF and NaN included)."""
    t = xml_trim(text)
    return (
        F.when(t.isin("INF", "+INF"), F.lit(float("inf")))
        .when(t == "-INF", F.lit(float("-inf")))
        .when(t == "NaN", F.lit(float("nan")))
        .otherwise(t.try_cast("double"))
    )
