"""Scalar column expressions.

Everything here composes ``pyspark.sql.functions`` so it stays inside
whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers, optionally signed; the text has had its white space removed.
_WHOLE = r"^[+-]?[0-9]+$"
# Plain decimal numbers with an optional exponent (no NaN, no infinity, no suffixes).
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"^\s+|\s+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def whole_number(c: Column | str, dash_as_zero: bool = True) -> Column:
    """Spreadsheet text as a BIGINT.

    All white space is removed first (so ``12 345`` reads as 12345); ``-`` means
    zero when ``dash_as_zero``; any other text that is not a whole number is NULL.
    """
    s = F.regexp_replace(col_(c), r"\s", "")
    parsed = F.when(s.rlike(_WHOLE), s.try_cast("bigint"))
    if dash_as_zero:
        return F.when(s == "-", F.lit(0).cast("bigint")).otherwise(parsed)
    return parsed


def decimal_number(c: Column | str) -> Column:
    """Text as a DOUBLE after trimming; dashes, placeholders and other text give NULL."""
    s = strip_space(c)
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def date_key(c: Column | str) -> Column:
    """Calendar date (or UTC day of a timestamp) as a ``yyyyMMdd`` BIGINT."""
    d = F.to_date(col_(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def is_licensed(c: Column | str) -> Column:
    """A licence string counts when it is present and not blank."""
    return col_(c).isNotNull() & (strip_space(c) != "")


def map_lookup(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Translate values through a literal map; misses give NULL."""
    if not mapping:
        return F.lit(None).cast("string")
    lit_map = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(lit_map, col_(c))


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def stable_key(*cols: Column | str) -> Column:
    """Deterministic surrogate key (hex MD5) over the given columns.

    Parts are joined with a control character and NULLs get their own marker, so
    distinct inputs give distinct text. Reruns over the same input give the same
    keys. Pass timestamps as epoch numbers so the text does not depend on a zone.
    """
    parts = [F.coalesce(col_(c).cast("string"), F.lit("\u0002")) for c in cols]
    return F.md5(F.concat_ws("\u0001", *parts))


def uniform_hash(seed: int, salt: str, id_col: Column | str) -> Column:
    """Deterministic uniform number in [0, 1) from a seed, a salt and a row id.

    Unlike ``rand(seed)`` it does not depend on partitioning: the low 32 bits of
    xxHash64(seed, salt, id) are read as an unsigned integer over 2^32.
    """
    h = F.xxhash64(F.lit(seed), F.lit(salt), col_(id_col).cast("bigint"))
    return F.pmod(h, F.lit(4294967296)).cast("double") / F.lit(4294967296.0)


_MONTH_FIRST = r"^[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}$"
_DAY_FIRST = r"^[0-9]{1,2} [A-Z][a-z]{2}, [0-9]{4}$"


def parse_release_date(c: Column | str) -> Column:
    """Store release text such as ``Aug 21, 2012`` or ``21 Aug, 2012`` as a DATE.

    Months are English three-letter abbreviations with a capital first letter;
    anything else (``Coming soon``, a bare year, empty text) is NULL.
    """
    s = col_(c)
    return (
        F.when(s.rlike(_MONTH_FIRST), F.try_to_timestamp(s, F.lit("MMM d, yyyy")))
        .when(s.rlike(_DAY_FIRST), F.try_to_timestamp(s, F.lit("d MMM, yyyy")))
        .cast("date")
    )
