"""Ship names, hull numbers and dates read from archive record titles.

Two title readers exist because the catalog export and the search index
were built with different rules; both are kept so each index can be
rebuilt exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipwake.functions.numbers import trim_space

# English month names, January to December, as matched in titles.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def _after_first(text: Column, needle: str) -> Column:
    """Text after the first occurrence of needle when it sits past position 0."""
    pos = F.instr(text, needle)
    rest = F.regexp_replace(text, "(?s)^.*?" + _quote(needle), "")
    return F.when(pos > 1, rest).otherwise(text)


def _quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)


def _cut_before_char(text: Column, ch: str) -> Column:
    pos = F.instr(text, ch)
    return F.when(pos > 1, F.substring_index(text, ch, 1)).otherwise(text)


def ship_name_catalog(title: Column) -> Column:
    """Ship name by the catalog index rules (ordered cuts, then clean-up)."""
    name = F.coalesce(title, F.lit(""))
    name = _cut_before_char(name, ":")
    name = _cut_before_char(name, "(")
    name = F.regexp_replace(name, r"(?sU)\d+/\d+/.*$", "")
    name = F.regexp_replace(name, r"(?sU)- \w+ \d{4}/.*$", "")
    name = _after_first(name, " of the ")
    name = _after_first(name, " of ")
    name = F.when(
        F.instr(name, "U.S.S.") > 0,
        F.concat(F.lit("USS "), F.regexp_replace(name, r"(?s)^.*?U\.S\.S\.", "")),
    ).otherwise(name)
    name = F.trim(F.regexp_replace(name, r"(?U)\s+", " "))
    return F.trim(F.regexp_replace(name, r",+$", ""))


def hull_number(title: Column) -> Column:
    """Hull number such as DD-119: in parentheses, else leading the title."""
    in_parens = F.regexp_extract(title, r"(?U)\((\w+-\d+)\)", 1)
    leading = F.regexp_extract(trim_space(title), r"(?U)^([A-Z]+-\d+)\b", 1)
    return F.coalesce(F.nullif(in_parens, F.lit("")), F.nullif(leading, F.lit("")))


_RANGE_ISO = r"(?U)(\d+)/(\d+)/(\d+)\s*-\s*(\d+)/(\d+)/(\d+)"
_MONTH_YEAR = r"(?U)- (\w+) (\d{4})"


def _iso(y: Column, m: Column, d: Column) -> Column:
    yl, ml, dl = (F.regexp_extract(c, r"^[0-9]+$", 0).try_cast("long") for c in (y, m, d))
    return F.when(
        yl.isNotNull() & ml.isNotNull() & dl.isNotNull(),
        F.format_string("%04d-%02d-%02d", yl, ml, dl),
    )


def title_dates_iso(title: Column) -> tuple[Column, Column]:
    """(start, end) as ISO text from a title, not checked against the calendar.

    'm/d/y - m/d/y' gives both dates zero-padded; else the first
    '- Month YYYY' gives the first and last day of that month; else nulls.
    """
    t = F.coalesce(title, F.lit(""))
    has_range = t.rlike(_RANGE_ISO)
    g = [F.regexp_extract(t, _RANGE_ISO, i) for i in range(1, 7)]
    range_start = _iso(g[2], g[0], g[1])
    range_end = _iso(g[5], g[3], g[4])

    word = F.lower(F.regexp_extract(t, _MONTH_YEAR, 1))
    year = F.regexp_extract(t, _MONTH_YEAR, 2).try_cast("int")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), word).cast("int")
    first_day = F.when(
        t.rlike(_MONTH_YEAR) & (month > 0) & year.isNotNull(), F.make_date(year, month, F.lit(1))
    )
    month_start = F.date_format(first_day, "yyyy-MM-dd")
    month_end = F.date_format(F.last_day(first_day), "yyyy-MM-dd")

    start = F.when(has_range, range_start).otherwise(month_start)
    end = F.when(has_range, range_end).otherwise(month_end)
    return start, end


_API_SHIP = r"(?U)U\.?S\.?S\.?\s+([A-Za-z][A-Za-z\s\-]*)"


def ship_name_api(title: Column) -> Column:
    """Ship name by the search index rule: 'USS ' + the name after U.S.S.; else ''."""
    t = F.coalesce(title, F.lit(""))
    raw = F.regexp_extract(t, _API_SHIP, 1)
    name = trim_space(F.substring_index(F.substring_index(raw, ":", 1), ",", 1))
    return F.when(t.rlike(_API_SHIP), F.concat(F.lit("USS "), name)).otherwise(F.lit(""))


_RANGE_RAW = r"(?U)(\d{1,2}/\d{1,2}/\d{4})\s*-\s*(\d{1,2}/\d{1,2}/\d{4})"
_YEAR_END = r"(?U):\s*(\d{4})\s*$"


def title_dates_raw(title: Column) -> tuple[Column, Column]:
    """(start, end) exactly as written in a title, or ('', '')."""
    t = F.coalesce(title, F.lit(""))
    year = F.regexp_extract(t, _YEAR_END, 1)
    start = F.when(t.rlike(_RANGE_RAW), F.regexp_extract(t, _RANGE_RAW, 1)).otherwise(year)
    end = F.when(t.rlike(_RANGE_RAW), F.regexp_extract(t, _RANGE_RAW, 2)).otherwise(year)
    return start, end


def folder_name(na_id: Column, title: Column) -> Column:
    """Safe folder name: id, '_', title without symbols, spaces as '_', max 120 chars."""
    clean = F.regexp_replace(F.coalesce(title, F.lit("")), r"(?U)[^\w\s-]", "")
    clean = F.regexp_replace(trim_space(clean), r"(?U)\s+", "_")
    return F.substring(F.concat(na_id, F.lit("_"), clean), 1, 120)
