"""Synthetic data: per-column value domains turned into columns over ``spark.range``.

A generated row is a pure function of ``(seed, column, row id)``: the random
draw ``u`` in [0, 1) is a hash of those three, and NULLs use a second,
separately salted draw.  Output therefore does not depend on the partition
count, and any number of rows is generated in parallel without shuffles.
Without randomness, values cycle through the domain by row id.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Word list for generated text; a template token draws one word from it.
WORDS = ["alder", "birch", "cedar", "dune", "ember", "fjord", "grove", "heath", "inlet", "juniper", "knoll",
         "larch", "meadow", "nettle", "oak", "pine", "quarry", "ridge", "sorrel", "thistle", "upland", "vale",
         "willow", "yarrow"]

# Default domains when only a schema is known: whole numbers 0..1,000,000 and
# decimals on a 0.1 grid over the same span.
DEFAULT_MAX = 1_000_000
DEFAULT_STEP = Decimal("0.1")

_MANTISSA = (1 << 53) - 1


def draw(seed: int, column: str, salt: str = "value") -> Column:
    """The per-row draw in [0, 1) for one column."""
    h = F.xxhash64(F.lit(seed), F.lit(column), F.lit(salt), F.col("id"))
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(_MANTISSA + 1))


@dataclass(frozen=True)
class IntRange:
    """Whole numbers in ``[lo, hi]``, both inclusive."""
    lo: int
    hi: int
    null_fraction: float = 0.0


@dataclass(frozen=True)
class SteppedDecimal:
    """Values ``lo + step * k`` for ``k = 0 .. floor((hi - lo) / step)``; ``hi`` need not be on the grid."""
    lo: Decimal
    hi: Decimal
    step: Decimal = DEFAULT_STEP
    null_fraction: float = 0.0


@dataclass(frozen=True)
class Categorical:
    """One value of a list."""
    values: tuple[str, ...]
    null_fraction: float = 0.0


@dataclass(frozen=True)
class Template:
    """Text from a template where each ``\\w`` token is one word of ``words``."""
    template: str = r"\w"
    words: tuple[str, ...] = field(default_factory=lambda: tuple(WORDS))
    null_fraction: float = 0.0


@dataclass(frozen=True)
class Expression:
    """A SQL expression evaluated per row."""
    sql: str
    null_fraction: float = 0.0


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: T.DataType
    domain: IntRange | SteppedDecimal | Categorical | Template | Expression


def _pick_index(size: int, u: Column | None) -> Column:
    """Index 0..size-1: from the draw when random, else cycling by row id."""
    if u is None:
        return F.pmod(F.col("id"), F.lit(size))
    return F.least(F.floor(u * F.lit(size)), F.lit(size - 1)).cast("bigint")


def _decimal_type(*values: Decimal) -> str:
    scale = max(max(-v.as_tuple().exponent, 0) for v in values)
    return f"decimal(38,{min(scale, 18)})"


def _value(spec: ColumnSpec, seed: int, random: bool) -> Column:
    u = draw(seed, spec.name) if random else None
    d = spec.domain
    if isinstance(d, IntRange):
        size = d.hi - d.lo + 1
        return (F.lit(d.lo) + _pick_index(size, u)).cast(spec.data_type)
    if isinstance(d, SteppedDecimal):
        points = int((d.hi - d.lo) // d.step) + 1
        dec = _decimal_type(d.lo, d.step)
        k = _pick_index(points, u).cast("decimal(20,0)")
        return (F.lit(str(d.lo)).cast(dec) + k * F.lit(str(d.step)).cast(dec)).cast(spec.data_type)
    if isinstance(d, Categorical):
        values = F.array(*[F.lit(v) for v in d.values])
        return F.element_at(values, (_pick_index(len(d.values), u) + 1).cast("int")).cast(spec.data_type)
    if isinstance(d, Template):
        words = F.array(*[F.lit(w) for w in d.words])
        parts = d.template.split(r"\w")
        pieces: list[Column] = []
        for j, literal in enumerate(parts):
            if literal:
                pieces.append(F.lit(literal))
            if j < len(parts) - 1:
                uj = draw(seed, spec.name, f"word{j}") if random else None
                pieces.append(F.element_at(words, (_pick_index(len(d.words), uj) + 1).cast("int")))
        return F.concat(*pieces).cast(spec.data_type) if pieces else F.lit("").cast(spec.data_type)
    if isinstance(d, Expression):
        return F.expr(d.sql).cast(spec.data_type)
    raise TypeError(f"unknown domain {d!r}")


def build(spark: SparkSession, specs: list[ColumnSpec], rows: int, partitions: int | None = None,
          seed: int = 0, random: bool = True) -> DataFrame:
    """Generate ``rows`` rows with one column per spec, in ``partitions`` partitions."""
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(0, rows)
    columns = []
    for spec in specs:
        value = _value(spec, seed, random)
        if spec.domain.null_fraction > 0:
            value = F.when(draw(seed, spec.name, "null") >= F.lit(spec.domain.null_fraction), value)
        columns.append(value.alias(spec.name))
    if not columns:
        return ids.select()
    return ids.select(*columns)


def default_domain(data_type: T.DataType) -> IntRange | SteppedDecimal | Categorical | Template | Expression:
    """Per-type default domain used when only a schema is known."""
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        hi = {T.ByteType: 127, T.ShortType: 32767}.get(type(data_type), DEFAULT_MAX)
        return IntRange(0, hi)
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        return SteppedDecimal(Decimal(0), Decimal(DEFAULT_MAX), DEFAULT_STEP)
    if isinstance(data_type, T.BooleanType):
        return Expression("id % 2 = 0")
    if isinstance(data_type, T.DateType):
        return Expression("date_add(DATE'2000-01-01', CAST(id % 10000 AS INT))")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return Expression("timestamp_seconds(946684800 + id % 315360000)")
    return Template()


def specs_from_schema(schema: T.StructType, overrides: dict[str, object] | None = None) -> list[ColumnSpec]:
    """One spec per schema field with default domains; ``overrides`` replaces chosen domains."""
    overrides = overrides or {}
    return [ColumnSpec(f.name, f.dataType, overrides.get(f.name, default_domain(f.dataType)))
            for f in schema.fields]


def fit_specs(df: DataFrame, step: Decimal = DEFAULT_STEP) -> list[ColumnSpec]:
    """Measure each column's range and NULL share (one aggregate pass) and
    return specs for a look-alike.  Columns are fitted alone; correlations
    are not kept.  Only the one-row aggregate reaches the driver.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"_nn{i}"))
        if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            aggs += [F.min(c).cast("decimal(38,10)").alias(f"_lo{i}"), F.max(c).cast("decimal(38,10)").alias(f"_hi{i}")]
    stats = df.agg(*aggs).collect()[0]
    rows = stats["_rows"]
    specs = []
    for i, f in enumerate(fields):
        non_null = stats[f"_nn{i}"]
        null_fraction = 0.0 if rows == 0 else (rows - non_null) / rows
        lo = stats[f"_lo{i}"] if f"_lo{i}" in stats else None
        hi = stats[f"_hi{i}"] if f"_hi{i}" in stats else None
        if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)) and lo is not None:
            domain = IntRange(int(lo), int(hi), null_fraction)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)) and lo is not None:
            domain = SteppedDecimal(Decimal(lo).normalize(), Decimal(hi).normalize(), step, null_fraction)
        elif isinstance(f.dataType, T.StringType):
            domain = Template(null_fraction=null_fraction)
        elif non_null == 0:
            domain = Expression("NULL", 1.0)
        else:
            base = default_domain(f.dataType)
            domain = base
        specs.append(ColumnSpec(f.name, f.dataType, domain))
    return specs
