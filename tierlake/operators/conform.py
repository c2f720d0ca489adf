"""Conforming raw columns and flattening nested ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.functions.text import blank_to_null, strip_ws


def silver_conform(df: DataFrame, columns: dict[str, tuple], errors_col: str = "cast_errors"
                   ) -> DataFrame:
    """Rename, trim, cast and default columns in one projection.

    ``columns`` maps an output name to ``(source, type)`` or
    ``(source, type, default)``.  Text is stripped of surrounding white space
    and blank text becomes null before casting; casts never fail the job
    (``try_cast``), and every output whose present source value did not cast
    is named in ``errors_col``, ready for a validation rule.
    """
    out, failed = [], []
    for name, spec in columns.items():
        source, dtype = spec[0], spec[1]
        raw = F.col(source)
        if isinstance(df.schema[source].dataType, T.StringType):
            raw = blank_to_null(strip_ws(raw))
        value = raw.try_cast(dtype)
        failed.append(F.when(raw.isNotNull() & value.isNull(), F.lit(name)))
        if len(spec) > 2:
            value = F.coalesce(value, F.lit(spec[2]).cast(dtype))
        out.append(value.alias(name))
    return df.select(*out, F.array_compact(F.array(*failed)).alias(errors_col))


def flatten_nested(df: DataFrame, path: str, keep: Sequence[str], prefix: str = "") -> DataFrame:
    """Child rows from a nested column, keeping parents without children.

    An array gives ``position`` (from 1) and ``value`` per element, a map
    gives ``key`` and ``value`` per entry, and a struct gives one column per
    field.  A null or empty array or map still yields one row of nulls.
    """
    dtype = df.schema[path].dataType
    if isinstance(dtype, T.ArrayType):
        return (df.select(*keep, F.posexplode_outer(path).alias("_pos", f"{prefix}value"))
                  .withColumn(f"{prefix}position", (F.col("_pos") + 1).cast("int")).drop("_pos"))
    if isinstance(dtype, T.MapType):
        return df.select(*keep, F.explode_outer(path).alias(f"{prefix}key", f"{prefix}value"))
    if isinstance(dtype, T.StructType):
        return df.select(*keep, *[F.col(f"{path}.{f.name}").alias(prefix + f.name) for f in dtype.fields])
    raise TypeError(f"{path} is {dtype.simpleString()}, not an array, map or struct")
