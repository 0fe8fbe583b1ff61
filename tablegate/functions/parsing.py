"""Lenient text-to-type conversions for delivered tables, as SQL expressions.

Deliveries arrive as text. These helpers turn text into typed values the way
the gate needs them: anything that does not read as the target type becomes
NULL and never raises, whatever the session's ANSI setting. Every helper is a
built-in Spark expression (a regular-expression guard in front of
``try_cast``), so typing stays inside whole-stage code generation.

The helpers build Spark SQL text from SQL text. A whole table's typing or
rule suite then reaches the JVM in a few calls instead of one call per
function, which keeps planning cheap however many columns and rules there
are. :func:`column` turns any of them into a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# yyyy-M-d, optionally followed by [space or T]H:m:s and a fraction.
DATETIME_TEXT = r"^\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{1,2}:\d{1,2}(\.\d+)?)?\z"

# Plain or exponent notation, or NaN / Infinity, with blanks around it.
NUMBER_TEXT = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"

# The strict mask of the timestamp rule: yyyy-MM-dd HH:mm:ss, nothing else.
STRICT_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
STRICT_TIMESTAMP_MASK = "yyyy-MM-dd HH:mm:ss"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def sql_string(s: str) -> str:
    """A Spark SQL string literal holding exactly ``s``."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted column reference, safe for any column name."""
    return "`" + name.replace("`", "``") + "`"


def column(sql: str) -> Column:
    return F.expr(sql)


def is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def text_to_timestamp(e: str) -> str:
    """``yyyy-M-d[( |T)H:m:s[.f]]`` text as a timestamp; NULL otherwise.

    A date alone reads as midnight. Impossible calendar days give NULL.
    """
    return f"CASE WHEN {e} RLIKE {sql_string(DATETIME_TEXT)} THEN try_cast({e} AS TIMESTAMP) END"


def text_to_date(e: str) -> str:
    """The same layouts as :func:`text_to_timestamp`, keeping the day."""
    return f"CAST({text_to_timestamp(e)} AS DATE)"


def text_to_double(e: str) -> str:
    """Plain or exponent notation, NaN and Infinity, as a double."""
    return f"CASE WHEN {e} RLIKE {sql_string(NUMBER_TEXT)} THEN try_cast(trim({e}) AS DOUBLE) END"


def double_to_int(d: str) -> str:
    """Truncate toward zero; NaN, infinities and out-of-range values give NULL."""
    return (
        f"CASE WHEN NOT isnan({d}) AND {d} > {float(INT_MIN - 1)!r}D AND {d} < {float(INT_MAX + 1)!r}D "
        f"THEN CAST(CASE WHEN {d} >= 0 THEN floor({d}) ELSE ceil({d}) END AS INT) END"
    )


def text_to_int(e: str) -> str:
    """A number read as a 32-bit integer, truncated toward zero."""
    return double_to_int(f"({text_to_double(e)})")


def to_timestamp_any(e: str, dtype: T.DataType) -> str:
    if is_text(dtype):
        return text_to_timestamp(e)
    if isinstance(dtype, T.TimestampType):
        return e
    return f"try_cast({e} AS TIMESTAMP)"


def to_date_any(e: str, dtype: T.DataType) -> str:
    if is_text(dtype):
        return text_to_date(e)
    if isinstance(dtype, T.DateType):
        return e
    return f"try_cast({e} AS DATE)"


def to_double_any(e: str, dtype: T.DataType) -> str:
    if is_text(dtype):
        return text_to_double(e)
    if isinstance(dtype, T.DoubleType):
        return e
    return f"try_cast({e} AS DOUBLE)"


def to_int_any(e: str, dtype: T.DataType) -> str:
    if is_text(dtype):
        return text_to_int(e)
    if isinstance(dtype, T.IntegerType):
        return e
    if isinstance(dtype, (T.ByteType, T.ShortType)):
        return f"CAST({e} AS INT)"
    if isinstance(dtype, T.NumericType):
        return double_to_int(f"CAST({e} AS DOUBLE)")
    return f"try_cast({e} AS INT)"


def strict_timestamp_ok(e: str) -> str:
    """True when text is exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time."""
    return (
        f"({e} RLIKE {sql_string(STRICT_TIMESTAMP_TEXT)} AND "
        f"try_to_timestamp({e}, {sql_string(STRICT_TIMESTAMP_MASK)}) IS NOT NULL)"
    )


def value_text(e: str) -> str:
    """Text form of a checked value, as violations report it."""
    return f"CAST({e} AS STRING)"
