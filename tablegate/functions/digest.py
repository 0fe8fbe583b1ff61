"""A fixed-width fingerprint of a whole row, for de-duplication state.

Streaming de-duplication must remember every row it has seen. Remembering
the rows themselves makes the state as wide as the table; remembering a
SHA-256 digest of each row keeps it at 32 bytes per distinct row, however
wide the rows are. Two different rows share a digest only through a SHA-256
collision.

The digest reads an unambiguous text form of the row: every column becomes
``<length>:<text>``, or ``-`` when NULL, in column order, so no two rows
share a text form by shifting characters between neighbouring columns.
Floating-point zeros are made positive first, so ``-0.0`` and ``0.0`` count
as the same value, as they do in SQL ``DISTINCT``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON text of nested values keeps timestamps to the microsecond and keeps
# NULL fields, so nested values stay distinguishable.
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def _text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(col == 0, F.lit(0.0)).otherwise(col.cast("double")).cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.hex(col)
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(col, _JSON_OPTIONS)
    return col.cast("string")


def row_digest(df: DataFrame) -> Column:
    """32-byte SHA-256 digest of every column of ``df``, NULLs included."""
    pieces = []
    for field in df.schema.fields:
        text = _text(F.col(f"`{field.name}`"), field.dataType)
        pieces.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(F.lit(""), *pieces), 256))
