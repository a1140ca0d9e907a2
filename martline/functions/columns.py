"""Column expressions used by the retail and toll jobs.

Every function takes and returns ``Column`` objects built from
``pyspark.sql.functions``, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# ASCII letters only: a-z are upper-cased and every other character (é, ß, ü) is kept.
ASCII_LOWER = string.ascii_lowercase
ASCII_UPPER = string.ascii_uppercase


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: ColumnLike, last: ColumnLike) -> Column:
    """``first + ' ' + last``; null when either part is null, nothing trimmed."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def replace_values(c: ColumnLike, mapping: dict[str, str]) -> Column:
    """Replace whole cell values found in ``mapping``; other values pass unchanged."""
    c = _col(c)
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def parse_double(c: ColumnLike) -> Column:
    """Parse a number typed as text: spaces trimmed, ``NaN`` becomes null.

    A non-null text that is not a number raises an error, whatever the
    session's ANSI setting, instead of silently turning into null.
    """
    text = F.trim(_col(c))
    parsed = text.try_cast("double")
    checked = F.when(
        parsed.isNull() & text.isNotNull(),
        F.raise_error(F.concat(F.lit("malformed number: '"), text, F.lit("'"))).cast("double"),
    ).otherwise(parsed)
    return F.nanvl(checked, F.lit(None).cast("double"))


def parse_bigint(c: ColumnLike, what: str = "id") -> Column:
    """Parse an integer text (spaces trimmed); a missing or malformed value raises."""
    text = F.trim(_col(c))
    parsed = text.try_cast("bigint")
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"missing or malformed {what}: '"), F.coalesce(text, F.lit("null")), F.lit("'"))).cast(
            "bigint"
        ),
    ).otherwise(parsed)


def to_bigint(c: ColumnLike) -> Column:
    """Cast to bigint; fractional values round half to even, and whole numbers of any size stay exact."""
    return F.bround(_col(c), 0).cast("bigint")


def is_positive_price(c: ColumnLike) -> Column:
    """True for a price above zero; null, NaN, zero and negatives are false."""
    c = _col(c)
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))


def line_amount(price: ColumnLike, quantity: ColumnLike) -> Column:
    """Exact line amount: price rounded to cents (half away from zero) times quantity.

    Null when price or quantity is null; the result is ``decimal(38,2)``.
    """
    cents = F.round(_col(price).cast("decimal(38,10)"), 2).cast("decimal(28,2)")
    return (cents * _col(quantity).cast("decimal(20,0)")).cast("decimal(38,2)")


def blank_to_null(c: ColumnLike) -> Column:
    """Null for a missing, empty or whitespace-only text; other texts unchanged."""
    c = _col(c)
    return F.when(F.trim(c) == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def select_fields(c: ColumnLike, sep: str, first: int, last: int | None = None) -> Column:
    """Fields ``first``..``last`` (1-based) of a delimited line, re-joined by ``sep``.

    Follows the behaviour of the ``cut`` tool: a line without the separator is
    returned whole, fields past the end are dropped, and a line with fewer
    than ``first`` fields gives an empty string. Quotes are not special.
    """
    c = _col(c)
    parts = F.split(c, re.escape(sep), -1)
    length = (last - first + 1) if last is not None else 1 << 30
    picked = F.array_join(F.slice(parts, first, length), sep)
    return F.when(F.instr(c, sep) == 0, c).otherwise(picked)


def field(c: ColumnLike, sep: str, n: int) -> Column:
    """Field ``n`` (1-based) split on ``sep``; null when the line has fewer fields."""
    return F.get(F.split(_col(c), re.escape(sep), -1), n - 1)


def delete_chars(c: ColumnLike, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def blanks_to_delimiter(c: ColumnLike, sep: str = ",", blanks: str = " \t") -> Column:
    """Turn each blank character (space or tab by default) into ``sep``."""
    return F.translate(_col(c), blanks, sep * len(blanks))


def squeeze_spaces(c: ColumnLike) -> Column:
    """Collapse each run of spaces into one space, without trimming."""
    return F.regexp_replace(_col(c), " +", " ")


def ascii_upper(c: ColumnLike) -> Column:
    """Upper-case ASCII a-z only; accented and other letters stay as they are."""
    return F.translate(_col(c), ASCII_LOWER, ASCII_UPPER)


def format_timestamp(c: ColumnLike) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def parse_ctime(c: ColumnLike) -> Column:
    """Parse a ``Thu Mar  7 06:05:33 2024`` style time; null when it does not parse."""
    without_day = F.regexp_replace(F.trim(_col(c)), r"^[A-Za-z]+ +", "")
    return F.try_to_timestamp(F.regexp_replace(without_day, " +", " "), F.lit("MMM d HH:mm:ss yyyy"))


def archive_date(c: ColumnLike) -> Column:
    """The ``YYYYMMDD`` date in an archive name such as ``tolls-20240307.tgz``."""
    digits = F.regexp_extract(_col(c), r"(\d{8})\.tgz$", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")
