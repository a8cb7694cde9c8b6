"""Fitting landed data to a table schema: rescue, evolution and fixed schemas.

Column names match without regard to case; the table's spelling wins.  Three
regimes:

* **rescue** - the schema stays fixed.  Values of unknown columns, and values
  that cannot be converted to the column type without loss, are kept as a JSON
  object in ``_rescued`` (NULL when everything fits); the typed column is NULL.
  No row is dropped.
* **evolve** - new top-level columns are appended to the schema (nullable;
  older rows read NULL).  A value whose type conflicts with a saved column is
  an error, raised before anything is written.
* **fixed** - unknown columns are ignored and missing ones read NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESCUED_COLUMN = "_rescued"
# Whole malformed JSON or CSV records, kept as text.
RAW_COLUMN = "_raw"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


class SchemaConflict(ValueError):
    """A landed value's type conflicts with the saved column type."""


def column_lookup(columns: list[str]) -> dict[str, str]:
    """Lower-cased name -> actual name; the first spelling wins."""
    lookup: dict[str, str] = {}
    for c in columns:
        lookup.setdefault(c.lower(), c)
    return lookup


def resolve(df: DataFrame, name: str) -> str:
    """The spelling ``df`` uses for ``name`` (case-insensitive), or ``name`` itself."""
    return column_lookup(df.columns).get(name.lower(), name)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _convert(source: Column, source_type: T.DataType, target: T.DataType) -> Column:
    """Convert without silent loss: atomic values go through their text form, so
    1.5 does not become the integer 1 (it does not convert, and is rescued).
    Fields of structs, also inside arrays, are matched by name."""
    if source_type == target:
        return source
    if isinstance(source_type, T.StructType) and isinstance(target, T.StructType):
        seen = {f.name.lower(): f for f in source_type.fields}
        fields = [_convert(source[seen[f.name.lower()].name], seen[f.name.lower()].dataType, f.dataType).alias(f.name)
                  if f.name.lower() in seen else F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields]
        return F.when(source.isNotNull(), F.struct(*fields))
    if isinstance(source_type, T.ArrayType) and isinstance(target, T.ArrayType):
        return F.transform(source, lambda item: _convert(item, source_type.elementType, target.elementType))
    if isinstance(source_type, (T.StructType, T.ArrayType, T.MapType)) or \
            isinstance(target, (T.StructType, T.ArrayType, T.MapType)):
        return source.try_cast(target)
    return source.cast("string").try_cast(target)


def conform_rescue(df: DataFrame, schema: T.StructType, rescued: str = RESCUED_COLUMN,
                   raw: str | None = None) -> DataFrame:
    """Fit ``df`` to ``schema`` and add the ``rescued`` JSON column, its names in ascending order.

    With ``raw`` set, a column of that name (a reader's corrupt-record column)
    is carried as is, holding whole records that could not be parsed.
    """
    lookup = column_lookup([c for c in df.columns if raw is None or c != raw])
    known = {f.name.lower() for f in schema.fields}
    typed: list[Column] = []
    rescued_fields: dict[str, Column] = {}
    for f in schema.fields:
        source = lookup.get(f.name.lower())
        if source is None:
            typed.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src_type = df.schema[source].dataType
        if src_type == f.dataType:
            typed.append(_q(source).alias(f.name))
            continue
        converted = _convert(_q(source), src_type, f.dataType)
        typed.append(converted.alias(f.name))
        rescued_fields[f.name] = F.when(_q(source).isNotNull() & converted.isNull(), _q(source))
    for lower, source in lookup.items():
        if lower not in known:
            rescued_fields[source] = _q(source)
    if rescued_fields:
        text = F.to_json(F.struct(*[value.alias(name) for name, value in sorted(rescued_fields.items(), key=lambda f: f[0])]))
        rescued_col = F.when(text != F.lit("{}"), text)
    else:
        rescued_col = F.lit(None).cast("string")
    extra = []
    if raw is not None:
        extra.append((_q(raw) if raw in df.columns else F.lit(None).cast("string")).alias(raw))
    return df.select(*typed, rescued_col.alias(rescued), *extra)


def conform_fixed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit ``df`` to ``schema``: missing columns NULL, unknown ones ignored."""
    lookup = column_lookup(df.columns)
    cols = []
    for f in schema.fields:
        source = lookup.get(f.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[source].dataType == f.dataType:
            cols.append(_q(source).alias(f.name))
        else:
            nested = isinstance(f.dataType, (T.StructType, T.ArrayType))
            source_type = df.schema[source].dataType
            cols.append((_convert(_q(source), source_type, f.dataType) if nested else _q(source).try_cast(f.dataType))
                        .alias(f.name))
    return df.select(*cols)


def _compatible(saved: T.DataType, seen: T.DataType) -> bool:
    """Whether values inferred as ``seen`` fit a column saved as ``saved``."""
    if saved == seen or isinstance(seen, T.NullType):
        return True
    if isinstance(saved, _FRACTIONAL) and isinstance(seen, _INTEGRAL + _FRACTIONAL):
        return True
    if isinstance(saved, T.LongType) and isinstance(seen, _INTEGRAL):
        return True
    if isinstance(saved, T.StructType) and isinstance(seen, T.StructType):
        lookup = {f.name.lower(): f for f in saved.fields}
        return all(f.name.lower() not in lookup or _compatible(lookup[f.name.lower()].dataType, f.dataType)
                   for f in seen.fields)
    if isinstance(saved, T.ArrayType) and isinstance(seen, T.ArrayType):
        return _compatible(saved.elementType, seen.elementType)
    return False


def evolve_schema(saved: T.StructType, seen: T.StructType) -> tuple[T.StructType, list[T.StructField]]:
    """The saved schema widened with new top-level columns of ``seen``.

    Returns ``(schema, added_fields)``; raises :class:`SchemaConflict` when a
    column of ``seen`` cannot be stored in the saved type.
    """
    lookup = {f.name.lower(): f for f in saved.fields}
    added: list[T.StructField] = []
    for f in seen.fields:
        current = lookup.get(f.name.lower())
        if current is None:
            if not isinstance(f.dataType, T.NullType):
                added.append(T.StructField(f.name, f.dataType, True))
                lookup[f.name.lower()] = f
        elif not _compatible(current.dataType, f.dataType):
            raise SchemaConflict(
                f"column {current.name!r} is saved as {current.dataType.simpleString()} "
                f"but new files hold {f.dataType.simpleString()}")
    return T.StructType(list(saved.fields) + added), added


def apply_hints(schema: T.StructType, hints: dict[str, str]) -> T.StructType:
    """Override inferred types of chosen columns (``{"landed_at": "timestamp"}``)."""
    if not hints:
        return schema
    lower = {k.lower(): v for k, v in hints.items()}
    fields = []
    for f in schema.fields:
        hint = lower.get(f.name.lower())
        fields.append(T.StructField(f.name, T.DataType.fromDDL(hint), True) if hint else f)
    return T.StructType(fields)
