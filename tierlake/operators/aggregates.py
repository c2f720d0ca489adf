"""Aggregations for marts, profiles and quality reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def entity_summary(df: DataFrame, key: str, value: str, ts: str,
                   distinct: str | None = None) -> DataFrame:
    """Count, mean, sample deviation, exact median and first and last activity
    per entity.  All are partial aggregates: the median keeps a value-to-count
    map, so its buffer grows with distinct values, not rows."""
    aggs = [F.count(F.lit(1)).alias("n"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("stddev"),
            F.percentile(F.col(value).cast("double"), 0.5).alias("median"),
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts")]
    if distinct:
        aggs.insert(1, F.count_distinct(distinct).alias("n_distinct"))
    return df.groupBy(key).agg(*aggs)


def olap_rollup(df: DataFrame, dims: Sequence[str], measures: Sequence[Column],
                kind: str = "rollup") -> DataFrame:
    """Subtotals with a ``level`` marker (``grouping_id``) that tells them apart
    from real nulls.  ``kind`` is ``rollup`` or ``cube``."""
    grouped = df.rollup(*dims) if kind == "rollup" else df.cube(*dims)
    return grouped.agg(F.grouping_id().alias("level"), *measures)


def pivot_counts(df: DataFrame, rows: Sequence[str], column: Column, values: Sequence,
                 prefix: str) -> DataFrame:
    """Cross-tab of counts for fixed ``values`` of ``column``, zero when absent.

    Conditional counts in one aggregate, so it is a single partial-aggregate
    shuffle with the column set known at planning time.
    """
    return df.groupBy(*rows).agg(*[
        F.count_if(column == F.lit(v)).alias(f"{prefix}{v}") for v in values])


def expectation_report(df: DataFrame, row_rules: Sequence[tuple[str, Column]],
                       unique_keys: dict[str, str] | None = None,
                       threshold: float = 0.01) -> DataFrame:
    """Checked and failed rows per named rule, with a pass verdict.

    ``row_rules`` are ``(name, passes)`` predicates (null counts as failing).
    ``unique_keys`` maps a rule name to a column whose value must occur once:
    a row fails when its value occurs in more than one row.  Row rules are
    counted inside the first key's two-stage aggregate (per value, then in
    total), so the table is scanned and shuffled once; partial aggregation
    keeps a repeated value from piling up in one task.
    """
    keys = list((unique_keys or {}).items())
    fails = [(name, (~F.coalesce(passes, F.lit(False))).cast("long")) for name, passes in row_rules]
    if keys:
        first_rule, first_key = keys[0]
        per_value = df.groupBy(first_key).agg(
            F.count(F.lit(1)).alias("_n"), *[F.sum(f).alias(n) for n, f in fails])
        totals = per_value.agg(
            F.sum("_n").alias("_checked"), *[F.sum(n).alias(n) for n, _ in fails],
            F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias(first_rule))
        names = [n for n, _ in fails] + [first_rule]
    else:
        totals = df.agg(F.count(F.lit(1)).alias("_checked"), *[F.sum(f).alias(n) for n, f in fails])
        names = [n for n, _ in fails]
    report = _stack_counts(totals, names)
    for rule, key in keys[1:]:
        per_value = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        extra = per_value.agg(F.sum("_n").alias("_checked"),
                              F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias(rule))
        report = report.unionByName(_stack_counts(extra, [rule]))
    rate = F.when(F.col("checked") > 0, F.col("failed") / F.col("checked"))
    return report.select("rule", "checked", "failed", rate.alias("fail_rate"),
                         (rate <= threshold).alias("passed"))


def _stack_counts(totals: DataFrame, names: Sequence[str]) -> DataFrame:
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"),
                                        F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("failed"))
                               for n in names]))
    return totals.select(F.coalesce(F.col("_checked"), F.lit(0)).cast("bigint").alias("checked"),
                         rows.alias("r")).select("r.rule", "checked", "r.failed")


def _as_text(c: str, dtype) -> Column:
    from pyspark.sql import types as T
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(c).cast("string")


def table_profile(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True,
                  rsd: float = 0.01) -> DataFrame:
    """One row per column: rows, nulls, distinct non-null values (exact or
    HyperLogLog++), least and greatest value rendered as text in the column's
    own order.  All columns are profiled in a single aggregate."""
    cols = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        distinct = F.count_distinct(c) if exact else F.approx_count_distinct(c, rsd)
        aggs += [F.count(c).alias(f"_nn{i}"), distinct.alias(f"_d{i}"),
                 F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}")]
    stats = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        (F.col("_rows") - F.col(f"_nn{i}")).alias("n_nulls"),
        F.col(f"_d{i}").cast("bigint").alias("n_distinct"),
        _as_text(f"_min{i}", types[c]).alias("min_value"),
        _as_text(f"_max{i}", types[c]).alias("max_value")) for i, c in enumerate(cols)]))
    return stats.select(F.col("_rows").alias("n_rows"), rows.alias("p")).select(
        "p.column_name", "n_rows", "p.n_nulls", "p.n_distinct", "p.min_value", "p.max_value")
