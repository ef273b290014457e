"""Date expressions for the weekly feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day, month and four-digit year, separated by '-' or '/', day and month with one
# or two ASCII digits.  Anything else (two-digit years, year first, non-ASCII
# dashes, junk) does not match.
DAY_MONTH_YEAR = r"^([0-9]{1,2})[-/]([0-9]{1,2})[-/]([0-9]{4})$"


def strip_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_day_month_year(c: Column) -> Column:
    """Parse day-first date text; bad or impossible dates give null.

    The text is trimmed, checked against :data:`DAY_MONTH_YEAR`, rewritten as
    ISO ``yyyy-MM-dd`` and parsed strictly, so ``31-02-2011`` is null rather
    than rolled over into March.
    """
    s = strip_spaces(c)
    iso = F.concat_ws(
        "-",
        F.regexp_extract(s, DAY_MONTH_YEAR, 3),
        F.lpad(F.regexp_extract(s, DAY_MONTH_YEAR, 2), 2, "0"),
        F.lpad(F.regexp_extract(s, DAY_MONTH_YEAR, 1), 2, "0"),
    )
    return F.when(s.rlike(DAY_MONTH_YEAR), F.try_to_date(iso, "yyyy-MM-dd"))


def date_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")
