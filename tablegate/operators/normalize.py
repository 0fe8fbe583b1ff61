"""Typing of delivered tables by column-name convention.

Columns are typed by name, case-sensitively, and the first matching
convention wins:

1. ``*_ts`` becomes a timestamp;
2. ``*_date``, ``date_*``, ``loss_event_date_from`` and ``loss_event_date_to``
   become dates;
3. ``*_amount`` becomes a double;
4. ``*_count`` becomes a 32-bit integer.

The survey column ``5_star_rating`` is renamed ``five_star_rating``. Every
other column passes through. All of it compiles into a single ``select``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablegate.functions import parsing

RENAMES = {"5_star_rating": "five_star_rating"}
DATE_RANGE_COLUMNS = ("loss_event_date_from", "loss_event_date_to")

Typer = Callable[[str, T.DataType], str]


def is_timestamp_name(name: str) -> bool:
    return name.endswith("_ts")


def is_date_name(name: str) -> bool:
    return name.endswith("_date") or name.startswith("date_") or name in DATE_RANGE_COLUMNS


def is_amount_name(name: str) -> bool:
    return name.endswith("_amount")


def is_count_name(name: str) -> bool:
    return name.endswith("_count")


# Conventions in the order they are tried.
CONVENTIONS: tuple[tuple[str, Callable[[str], bool], Typer], ...] = (
    ("timestamps", is_timestamp_name, parsing.to_timestamp_any),
    ("dates", is_date_name, parsing.to_date_any),
    ("amounts", is_amount_name, parsing.to_double_any),
    ("counts", is_count_name, parsing.to_int_any),
)


def _typed_columns(df: DataFrame, only: str | None, rename: bool) -> list[str]:
    out = []
    for field in df.schema.fields:
        name = field.name
        expr = parsing.ident(name)
        for kind, matches, typer in CONVENTIONS:
            if matches(name):
                if only is None or only == kind:
                    expr = typer(expr, field.dataType)
                break
        out.append(f"{expr} AS {parsing.ident(RENAMES.get(name, name) if rename else name)}")
    return out


def normalize(df: DataFrame) -> DataFrame:
    """Type every column by its name and apply the renames, in one projection."""
    return df.selectExpr(*_typed_columns(df, None, True))


def normalize_timestamps(df: DataFrame) -> DataFrame:
    return df.selectExpr(*_typed_columns(df, "timestamps", False))


def normalize_dates(df: DataFrame) -> DataFrame:
    return df.selectExpr(*_typed_columns(df, "dates", False))


def normalize_amounts(df: DataFrame) -> DataFrame:
    return df.selectExpr(*_typed_columns(df, "amounts", False))


def normalize_counts(df: DataFrame) -> DataFrame:
    return df.selectExpr(*_typed_columns(df, "counts", False))


def normalize_names(df: DataFrame) -> DataFrame:
    return df.selectExpr(*[f"{parsing.ident(c)} AS {parsing.ident(RENAMES.get(c, c))}" for c in df.columns])


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Names that the given convention would type (first match wins)."""
    names = []
    for name in df.columns:
        for k, matches, _ in CONVENTIONS:
            if matches(name):
                if k == kind:
                    names.append(name)
                break
    return names
