"""Declarative row rules.

A rule names a field, an error type, a text and a criticality, and compiles to
a boolean Spark SQL expression that is true for a **bad** row. A rule whose
predicate is NULL lets the row pass. Rules are plain frozen data, so suites are
tuples of rules and can be inspected, compared and reused on any table.

Rules compile to SQL text rather than to ``Column`` objects so that a suite
of any size reaches the JVM in a handful of calls; :meth:`Rule.bad` gives the
same predicate as a ``Column``.

The error texts are output data: they are kept exactly as the reports that
consume them expect.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import TYPE_CHECKING

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.functions import parsing
from tablegate.functions.parsing import ident, sql_string

if TYPE_CHECKING:
    from tablegate.operators.codes import CodeContext

# Error types and criticality used by every built-in rule.
STRUCTURE = "Structure & Completeness"
BUSINESS = "Business checks"
CRITICAL = "critical"

DEFAULT_MASK = "yyyy-MM-dd HH:mm:ss"
DEFAULT_AFTER = "1900-12-31 00:00:00"
DEFAULT_BEFORE = "9999-12-30 00:00:00"


class UnusableRule(Exception):
    """The rule cannot run on this table: its column is missing or unfit."""


def _atomic(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))


@dataclass(frozen=True)
class Rule:
    """Base rule: subclasses define ``failure_sql`` and the text pieces."""

    column: str
    nullable: bool = True
    error_type: str = field(default=STRUCTURE, kw_only=True)
    error_criticality: str = field(default=CRITICAL, kw_only=True)

    @property
    def field_name(self) -> str:
        return self.column

    # -- text -------------------------------------------------------------
    def _nullable_text(self) -> str:
        raise NotImplementedError

    def _required_text(self) -> str:
        raise NotImplementedError

    def static_text(self) -> str:
        body = self._nullable_text() if self.nullable else self._required_text()
        return f"The {self.column} column should {body}"

    # -- predicate --------------------------------------------------------
    def dtype(self, schema: T.StructType) -> T.DataType:
        """The column's type; raises :class:`UnusableRule` when absent.

        Names match case-sensitively, whatever the session setting.
        """
        for f in schema.fields:
            if f.name == self.column:
                return f.dataType
        raise UnusableRule(f"column {self.column!r} is missing")

    def ref(self) -> str:
        return ident(self.column)

    def failure_sql(self, schema: T.StructType, codes: CodeContext | None) -> str:
        """True when a non-null value breaks the rule."""
        raise NotImplementedError

    def bad_sql(self, schema: T.StructType, codes: CodeContext | None) -> str:
        """True exactly when the row breaks the rule (never NULL)."""
        broken = f"coalesce({self.failure_sql(schema, codes)}, false)"
        c = self.ref()
        if self.nullable:
            return f"({c} IS NOT NULL AND {broken})"
        return f"({c} IS NULL OR {broken})"

    def value_sql(self, schema: T.StructType) -> str:
        return parsing.value_text(self.ref())

    def bad(self, schema: T.StructType, codes: CodeContext | None = None) -> Column:
        return F.expr(self.bad_sql(schema, codes))


@dataclass(frozen=True)
class StringRule(Rule):
    """At most ``max_length`` characters in the value's text form."""

    max_length: int = 255

    def _nullable_text(self) -> str:
        return f"have a max length of {self.max_length} characters"

    def _required_text(self) -> str:
        return f"not be null and have a max length of {self.max_length} characters"

    def failure_sql(self, schema, codes):
        dtype = self.dtype(schema)
        if not _atomic(dtype):
            raise UnusableRule(f"{self.column}: {dtype.simpleString()} has no length")
        return f"(length(CAST({self.ref()} AS STRING)) > {int(self.max_length)})"


@dataclass(frozen=True)
class TimestampRule(Rule):
    """Text must match the mask exactly; typed timestamps and dates pass."""

    mask: str = DEFAULT_MASK

    def _nullable_text(self) -> str:
        return f"be a timestamp with format {self.mask}"

    def _required_text(self) -> str:
        return f"be a non null timestamp with format {self.mask}"

    def failure_sql(self, schema, codes):
        dtype = self.dtype(schema)
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            return "false"
        if not _atomic(dtype):
            raise UnusableRule(f"{self.column}: {dtype.simpleString()} is not a timestamp")
        text = f"CAST({self.ref()} AS STRING)"
        if self.mask == DEFAULT_MASK:
            return f"(NOT {parsing.strict_timestamp_ok(text)})"
        return f"(try_to_timestamp({text}, {sql_string(self.mask)}) IS NULL)"


@dataclass(frozen=True)
class DecimalRule(Rule):
    """The value must fit ``decimal(precision, scale)``; extra digits round."""

    precision: int = 18
    scale: int = 2

    def _nullable_text(self) -> str:
        return f"have a {self.precision} precision and {self.scale} scale"

    def _required_text(self) -> str:
        return f"not be null and have a {self.precision} precision and {self.scale} scale"

    def failure_sql(self, schema, codes):
        dtype = self.dtype(schema)
        if not isinstance(dtype, (T.NumericType, T.StringType)):
            raise UnusableRule(f"{self.column}: {dtype.simpleString()} is not a number")
        return f"(try_cast({self.ref()} AS DECIMAL({int(self.precision)}, {int(self.scale)})) IS NULL)"


@dataclass(frozen=True)
class AllowedValuesRule(Rule):
    """The value's text must be exactly one of a literal list."""

    values: tuple[str, ...] = ()
    error_type: str = field(default=BUSINESS, kw_only=True)

    def _listed(self) -> str:
        return ",".join(self.values)

    def _nullable_text(self) -> str:
        return f"be in {self._listed()}"

    def _required_text(self) -> str:
        return f"not be null and in {self._listed()}"

    def failure_sql(self, schema, codes):
        dtype = self.dtype(schema)
        if not _atomic(dtype):
            raise UnusableRule(f"{self.column}: {dtype.simpleString()} is not a code")
        if not self.values:
            return "true"
        listed = ", ".join(sql_string(v) for v in self.values)
        return f"(NOT (CAST({self.ref()} AS STRING) IN ({listed})))"


@dataclass(frozen=True)
class DateRangeRule(Rule):
    """The value must lie in the inclusive range ``[after, before]``.

    Typed timestamps and dates compare as timestamps; text compares as text.
    """

    after: str = DEFAULT_AFTER
    before: str = DEFAULT_BEFORE

    def _nullable_text(self) -> str:
        return f"be between {self.after} and {self.before}"

    def _required_text(self) -> str:
        return f"not be null and between {self.after} and {self.before}"

    def failure_sql(self, schema, codes):
        dtype = self.dtype(schema)
        c = self.ref()
        lo, hi = sql_string(self.after), sql_string(self.before)
        if isinstance(dtype, T.TimestampNTZType):
            return f"(NOT ({c} BETWEEN CAST({lo} AS TIMESTAMP_NTZ) AND CAST({hi} AS TIMESTAMP_NTZ)))"
        if isinstance(dtype, (T.TimestampType, T.DateType)):
            return f"(NOT (CAST({c} AS TIMESTAMP) BETWEEN CAST({lo} AS TIMESTAMP) AND CAST({hi} AS TIMESTAMP)))"
        if isinstance(dtype, T.StringType):
            return f"(NOT ({c} BETWEEN {lo} AND {hi}))"
        raise UnusableRule(f"{self.column}: {dtype.simpleString()} is not a time")


@dataclass(frozen=True)
class ReferenceCodeRule(Rule):
    """The value must be a code of ``domain`` for the row's operating entity.

    The allowed list, and so the error text, depends on the row's OE.
    """

    domain: str = ""
    error_type: str = field(default=BUSINESS, kw_only=True)

    def _prefix(self) -> str:
        body = "be in " if self.nullable else "not be null and in "
        return f"The {self.column} column should {body}"

    def static_text(self) -> str:
        """The text up to the list of codes, which follows from the row's OE."""
        return self._prefix()

    def failure_sql(self, schema, codes):
        dtype = self.dtype(schema)
        if not _atomic(dtype):
            raise UnusableRule(f"{self.column}: {dtype.simpleString()} is not a code")
        if codes is None:
            raise UnusableRule(f"{self.column}: no code lists were given")
        codes.require_oe(schema)
        return f"(NOT {codes.found_sql(self.domain, self.column)})"


@dataclass(frozen=True)
class PredicateRule(Rule):
    """A caller's SQL condition; the row fails when it is true.

    ``column`` names the reported field. Unknown or false conditions pass.
    """

    sql: str = "false"
    message: str = ""
    nullable: bool = True

    def static_text(self) -> str:
        return self.message

    def failure_sql(self, schema, codes):
        self.dtype(schema)
        return f"({self.sql})"

    def bad_sql(self, schema, codes):
        return f"coalesce({self.failure_sql(schema, codes)}, false)"


# Short constructors, in the notation of rule catalogues.
def string(column: str, max_length: int, *, required: bool = False) -> StringRule:
    return StringRule(column, not required, max_length=max_length)


def timestamp(column: str, *, required: bool = False, mask: str = DEFAULT_MASK) -> TimestampRule:
    return TimestampRule(column, not required, mask=mask)


def decimal(column: str, precision: int = 18, scale: int = 2, *, required: bool = False) -> DecimalRule:
    return DecimalRule(column, not required, precision=precision, scale=scale)


def allowed(column: str, values, *, required: bool = False) -> AllowedValuesRule:
    return AllowedValuesRule(column, not required, values=tuple(values))


def date_range(
    column: str,
    *,
    required: bool = False,
    after: str = DEFAULT_AFTER,
    before: str = DEFAULT_BEFORE,
) -> DateRangeRule:
    return DateRangeRule(column, not required, after=after, before=before)


def codes(column: str, domain: str, *, required: bool = False) -> ReferenceCodeRule:
    return ReferenceCodeRule(column, not required, domain=domain)


def predicate(
    column: str,
    sql: str,
    *,
    error_type: str,
    message: str,
    criticality: str = CRITICAL,
) -> PredicateRule:
    return PredicateRule(
        column, sql=sql, message=message, error_type=error_type, error_criticality=criticality
    )
