"""Rule-based validation: split rows into valid and rejected ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row breaks, in rule order.

    A rule is ``(name, passes)``; a null ``passes`` counts as a failure.
    """
    return F.array_compact(F.array(*[
        F.when(F.coalesce(passes, F.lit(False)), F.lit(None)).otherwise(F.lit(name))
        for name, passes in rules]))


def validate_route(df: DataFrame, rules: Sequence[Rule],
                   errors_col: str = "errors",
                   malformed: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Return ``(valid, rejected)``.

    ``rejected`` carries ``errors_col`` listing every failed rule.  When
    ``malformed`` is given, rows where it is true get only ``['malformed']``.
    Both outputs come from one projection, so the input is scanned once per
    consumer and the rules run inside generated code.
    """
    errs = failed_rules(rules)
    if malformed is not None:
        errs = F.when(malformed, F.array(F.lit("malformed"))).otherwise(errs)
    flagged = df.withColumn(errors_col, errs)
    valid = flagged.filter(F.size(errors_col) == 0).drop(errors_col)
    rejected = flagged.filter(F.size(errors_col) > 0)
    return valid, rejected
