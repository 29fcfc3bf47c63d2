"""Column functions for cleaning labels and header names.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: Java's Unicode classes make
# ``\s`` match tabs, no-break spaces and the other Unicode spaces as well.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Text that begins and ends with a visible ASCII character, as nearly all labels do.
_NO_EDGE_SPACE = r"(?s)^[!-~](.*[!-~])?\z"

# Letters with accents and their plain forms, for accent-insensitive matching
# of header names (lower-case input).
ACCENTED = "áàâäãåéèêëíìîïóòôöõúùûüýÿñç"
PLAIN = "aaaaaaeeeeiiiiooooouuuuyync"

# Field values that mean "missing" in the export files.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"]

BOM = "\ufeff"


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind, keeping case."""
    c = _as_col(col)
    # Looking for white space at every position costs several times as much as a look at both ends.
    return F.when(c.rlike(_NO_EDGE_SPACE), c).otherwise(F.regexp_replace(c, _EDGE_SPACE, ""))


def strip_bom(col: Column | str) -> Column:
    """Remove a leading byte-order mark."""
    c = _as_col(col)
    return F.when(c.startswith(BOM), c.substr(F.lit(2), F.length(c))).otherwise(c)


def strip_cr(col: Column | str) -> Column:
    """Remove one trailing carriage return."""
    c = _as_col(col)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def fold_name(col: Column | str) -> Column:
    """Lower-case a name and drop its accents, also those written as combining marks, for matching header roles."""
    return F.translate(F.regexp_replace(F.lower(_as_col(col)), r"\p{M}+", ""), ACCENTED, PLAIN)


def fold_label(col: Column | str) -> Column:
    """Strip white space of any kind and lower-case a label, keeping accents."""
    return F.lower(strip_space(col))


def null_token(col: Column | str) -> Column:
    """Turn a missing-value token into SQL NULL; any other text is kept exactly."""
    c = _as_col(col)
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
