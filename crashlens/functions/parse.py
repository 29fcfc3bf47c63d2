"""Column functions that parse raw export text: CSV fields, quantities,
clock times and the dashboard's k parameter.

Everything is a built-in Spark expression (regular expressions, casts and
array higher-order functions), so parsing runs on the executors in the JVM,
with no Python in the per-row path.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from decimal import Decimal
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.text import strip_space

# A decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent.  Anything else (inf, nan, 1,5, 3d, x)
# is not a number.
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A short whole number without a sign, which needs no further checks.
PLAIN_RE = r"^[0-9]{1,15}\z"

# A clock time H:M or H:M:S with H in 0-23 and M, S in 0-59, one or two
# digits each, and nothing else around it.
CLOCK_RE = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9](:[0-5]?[0-9])?\z"

# An integer literal as Python's int() reads it, after digits of other
# scripts have been mapped to ASCII: sign, digits, single underscores between.
INT_LITERAL_RE = r"^[+-]?[0-9]+(_[0-9]+)*\z"

DEFAULT_K = 5
MIN_K = 1
MAX_K = 10


def csv_field_pattern(sep: str) -> str:
    """Regex matching one CSV field and its terminating separator.

    A field is either double-quoted (with doubled quotes inside and possibly
    the separator) or a run of non-separator characters.  Possessive
    quantifiers keep the match linear on long remark fields.
    """
    return '("(?:[^"]++|"")*+"|[^' + sep + "]*+)" + sep


def split_fields(line: Column, sep: Column) -> Column:
    """Split a delimited line into its fields, honouring CSV quoting.

    ``sep`` is ';' or ','; each row may use either.  Quoted fields lose their
    outer quotes and have doubled quotes collapsed; unquoted fields are kept
    exactly, including surrounding spaces.
    """

    def split_with(s: str) -> Column:
        raw = F.regexp_extract_all(F.concat(line, F.lit(s)), F.lit(csv_field_pattern(s)), 1)
        return F.transform(raw, _unquote)

    # Lines without a quote character need no CSV parsing: a plain split on
    # the one-character separator is exact and much cheaper than the regex.
    plain = F.instr(line, '"') == 0
    return (
        F.when(plain & (sep == F.lit(";")), F.split(line, ";", -1))
        .when(plain, F.split(line, ",", -1))
        .when(sep == F.lit(";"), split_with(";"))
        .otherwise(split_with(","))
    )


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def to_quantity(raw: Column) -> Column:
    """Decimal value of a raw quantity field; junk, null and infinities give 0."""
    t = strip_space(raw)
    value = F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    # Inside array functions every mention of a value computes it anew, so plain numbers take a short way.
    return F.when(raw.rlike(PLAIN_RE), raw.try_cast("double")).when(finite, value).otherwise(F.lit(0.0))


def to_count(raw: Column) -> Column:
    """Whole count of a raw quantity field: its decimal value truncated toward zero."""
    return F.coalesce(to_quantity(raw).try_cast("bigint"), F.lit(0).cast("bigint"))


def sum_quantities(quantities: Column) -> Column:
    """Sum of to_quantity over an array of raw quantity fields (0 if empty or null)."""
    return F.aggregate(
        F.coalesce(quantities, F.array().cast("array<string>")),
        F.lit(0.0),
        lambda acc, q: acc + to_quantity(q),
    )


def within_long(total: Column) -> Column:
    """A whole number of any size as a 64-bit one; beyond its range the nearest that fits."""
    low, high = (F.lit(Decimal(bound)) for bound in (-(2**63), 2**63 - 1))
    return F.least(F.greatest(total, low), high).cast("bigint")


def sum_whole(column: str) -> Column:
    """The sum of a whole-number column over a group, exact at any size, as ``decimal(38,0)``."""
    return F.sum(F.col(column).cast("decimal(28,0)")).cast("decimal(38,0)")


def sum_counts(values: Column, quantity: Callable[[Column], Column] = lambda value: value) -> Column:
    """Sum of to_count over an array (0 if empty or null); ``quantity`` gets the raw quantity of an element.

    A sum beyond the range of a 64-bit number gives the nearest that fits.
    """
    quick = F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, v: F.try_add(acc, to_count(quantity(v))))
    # Only sums that do not fit are computed again, in decimals.
    exact = F.aggregate(
        values, F.lit(0).cast("decimal(38,0)"), lambda acc, v: (acc + to_count(quantity(v))).cast("decimal(38,0)")
    )
    return F.when(values.isNull(), F.lit(0).cast("bigint")).otherwise(F.coalesce(quick, within_long(exact)))


def hour_of(raw: Column) -> Column:
    """Hour of day of a raw clock time, or null if it is not a valid H:M[:S] time."""
    return F.when(raw.rlike(CLOCK_RE), F.regexp_extract(raw, CLOCK_RE, 1).cast("int"))


@lru_cache(maxsize=1)
def unicode_digits() -> tuple[str, str]:
    """Every Unicode decimal digit outside ASCII, with its ASCII equivalent."""
    src, dst = [], []
    for code in range(0x80, 0x110000):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def resolve_k(raw: Column) -> tuple[Column, Column]:
    """Number of clusters from a raw request parameter, and whether it defaulted.

    An integer literal (sign, decimal digits of any script, single underscores
    between digits, surrounding white space ignored) is clamped to 1..10; any
    other value, null or empty, gives the default 5.  Values of any size clamp
    without overflow, by looking at the digit string rather than casting it.
    """
    src, dst = unicode_digits()
    t = F.translate(strip_space(raw), src, dst)
    valid = F.coalesce(t.rlike(INT_LITERAL_RE), F.lit(False))
    negative = t.startswith("-")
    digits = F.regexp_replace(F.regexp_replace(t, r"[+_-]", ""), "^0+", "")
    magnitude = F.when(F.length(digits) > 2, F.lit(99)).otherwise(
        F.coalesce(F.when(digits != "", digits.cast("int")), F.lit(0))
    )
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    clamped = F.greatest(F.lit(MIN_K), F.least(F.lit(MAX_K), signed))
    k = F.when(valid, clamped).otherwise(F.lit(DEFAULT_K)).cast("int")
    return k, ~valid


def clamp_k(k: int | None) -> int:
    """Driver-side version of the same rule for a k given as a Python int."""
    if k is None:
        return DEFAULT_K
    return max(MIN_K, min(MAX_K, int(k)))
