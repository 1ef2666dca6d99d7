"""Date parsing and period arithmetic as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions.text import trim_all

#: Month abbreviations accepted in text dates, matched case-insensitively.
MONTHS = {"jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
          "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12}

#: Day zero of spreadsheet day numbers.
SPREADSHEET_EPOCH = "1899-12-30"
UNIX_EPOCH = "1970-01-01"

#: A bare four-digit year inside this closed range means 1 July of that year.
BARE_YEAR_RANGE = (1990, 2039)

#: Longest digit run read as a day offset; longer runs would leave the
#: timestamp range and are treated as junk.
MAX_OFFSET_DIGITS = 8

_ISO = r"^(\d{4})-(\d{1,2})-(\d{1,2})( 00:00:00)?$"
_MDY = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_DMONY = r"^(\d{1,2})([A-Za-z]{3})(\d{4})$"
_MON_YY = r"^([A-Za-z]{3})-(\d{2})$"
_M_YY = r"^(\d{1,2})/(\d{2})$"
_DIGITS = r"^\d+$"
_YEAR = r"^\d{4}$"


def _month_map() -> Column:
    return F.create_map(*[x for k, v in MONTHS.items() for x in (F.lit(k), F.lit(v))])


def _int(text: Column) -> Column:
    return text.try_cast("int")


def two_digit_year(yy: Column) -> Column:
    """Two-digit years 69-99 are 19xx and 00-68 are 20xx."""
    y = _int(yy)
    return F.when(y >= 69, y + 1900).otherwise(y + 2000)


def _ts(y: Column, m: Column, d: Column) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(y, m, d, zero, zero, zero)


def day_offset(digits: Column, epoch: str) -> Column:
    """Whole days after ``epoch`` as a zone-less timestamp at midnight."""
    n = F.when(F.length(digits) <= MAX_OFFSET_DIGITS, _int(digits))
    return F.date_add(F.lit(epoch).cast("date"), n).cast("timestamp_ntz")


def _sql_regex(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_date_sql(name: str) -> str:
    """The same parser as ``parse_date_text`` as one SQL expression over the
    column ``name`` (built in the JVM with one call instead of hundreds)."""
    s = "regexp_replace(`" + name + "`, " + _sql_regex(r"^\s+|\s+$") + ", '')"

    def grp(pattern, i):
        return f"regexp_extract({s}, {_sql_regex(pattern)}, {i})"

    def i(x):
        return f"try_cast({x} AS INT)"

    def ts(y, m, d):
        return f"try_make_timestamp_ntz({y}, {m}, {d}, 0, 0, 0)"

    months = "map(" + ", ".join(f"'{k}', {v}" for k, v in MONTHS.items()) + ")"

    def yy(x):
        return f"(CASE WHEN {i(x)} >= 69 THEN {i(x)} + 1900 ELSE {i(x)} + 2000 END)"

    def mon(x):
        return f"try_element_at({months}, lower({x}))"

    lo, hi = BARE_YEAR_RANGE
    return (
        "CASE "
        f"WHEN {s} RLIKE {_sql_regex(_ISO)} THEN {ts(i(grp(_ISO, 1)), i(grp(_ISO, 2)), i(grp(_ISO, 3)))} "
        f"WHEN {s} RLIKE {_sql_regex(_MDY)} THEN {ts(i(grp(_MDY, 3)), i(grp(_MDY, 1)), i(grp(_MDY, 2)))} "
        f"WHEN {s} RLIKE {_sql_regex(_DMONY)} THEN {ts(i(grp(_DMONY, 3)), mon(grp(_DMONY, 2)), i(grp(_DMONY, 1)))} "
        f"WHEN {s} RLIKE {_sql_regex(_MON_YY)} THEN {ts(yy(grp(_MON_YY, 2)), mon(grp(_MON_YY, 1)), '1')} "
        f"WHEN {s} RLIKE {_sql_regex(_M_YY)} THEN {ts(yy(grp(_M_YY, 2)), i(grp(_M_YY, 1)), '1')} "
        f"WHEN {s} RLIKE {_sql_regex(_YEAR)} AND {i(s)} BETWEEN {lo} AND {hi} THEN {ts(i(s), '7', '1')} "
        f"WHEN {s} RLIKE {_sql_regex(_DIGITS)} THEN CAST(date_add(DATE'{SPREADSHEET_EPOCH}', "
        f"CASE WHEN length({s}) <= {MAX_OFFSET_DIGITS} THEN {i(s)} END) AS TIMESTAMP_NTZ) "
        "END")


def parse_date_text(col: Column | str) -> Column:
    """Parse the mixed text date forms of queue feeds, month first.

    Accepted: ``yyyy-MM-dd`` (optionally `` 00:00:00``), ``M/d/yyyy``,
    ``ddMMMyyyy``, ``MMM-yy`` and ``M/yy`` (first of the month), a bare year
    1990-2039 (1 July), and other digit runs as spreadsheet day numbers.
    Everything else, impossible calendar dates included, is null. A column
    name is parsed through the equivalent SQL expression.
    """
    if isinstance(col, str):
        return F.expr(parse_date_sql(col))
    s = trim_all(col)
    months = _month_map()

    def grp(pattern: str, i: int) -> Column:
        return F.regexp_extract(s, pattern, i)

    iso = _ts(_int(grp(_ISO, 1)), _int(grp(_ISO, 2)), _int(grp(_ISO, 3)))
    mdy = _ts(_int(grp(_MDY, 3)), _int(grp(_MDY, 1)), _int(grp(_MDY, 2)))
    dmony = _ts(_int(grp(_DMONY, 3)), F.try_element_at(months, F.lower(grp(_DMONY, 2))),
                _int(grp(_DMONY, 1)))
    mon_yy = _ts(two_digit_year(grp(_MON_YY, 2)),
                 F.try_element_at(months, F.lower(grp(_MON_YY, 1))), F.lit(1))
    m_yy = _ts(two_digit_year(grp(_M_YY, 2)), _int(grp(_M_YY, 1)), F.lit(1))
    year = _int(s)
    lo, hi = BARE_YEAR_RANGE
    bare_year = _ts(year, F.lit(7), F.lit(1))
    return (F.when(s.rlike(_ISO), iso)
            .when(s.rlike(_MDY), mdy)
            .when(s.rlike(_DMONY), dmony)
            .when(s.rlike(_MON_YY), mon_yy)
            .when(s.rlike(_M_YY), m_yy)
            .when(s.rlike(r"^\d{4}$") & year.between(lo, hi), bare_year)
            .when(s.rlike(_DIGITS), day_offset(s, SPREADSHEET_EPOCH)))


def null_placeholder_years(ts: Column, years=(1899, 1900)) -> Column:
    """Null out dates whose year marks a spreadsheet placeholder."""
    return F.when(~F.year(ts).isin(*years) | ts.isNull(), ts)


def quarter_start(ts: Column) -> Column:
    return F.trunc(ts, "quarter")


def quarter_end(ts: Column) -> Column:
    return F.last_day(F.add_months(F.trunc(ts, "quarter"), 2))

#: Day-zero candidates for all-number date columns: Unix days and
#: spreadsheet day numbers.
DAY_ZERO_EPOCHS = (UNIX_EPOCH, SPREADSHEET_EPOCH)
