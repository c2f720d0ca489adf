"""Find pattern matches with their places, using built-in functions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT = 24  # characters kept before a match
PLACE = "rule:string,gap:int,length:int,accepted:boolean"  # a match without its text


def always(_: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Rule:
    """A kind of span: what to match, and which matches count.

    ``signs`` are characters of which a text must hold one, or it is skipped.
    A change to a rule must raise its ``version``.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] = always
    signs: str = ""
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


def add_matches(df: DataFrame, rules: Sequence[Rule], text: str = "text", wanted: Column | None = None,
                context: int = CONTEXT) -> DataFrame:
    """Replace ``text`` by ``matches``: every match of every rule, in text order.

    A match carries its rule's name, the length of the gap before it, its own
    length, whether it counts, the last ``context`` characters of that gap and
    the matched value.  The gaps come from splitting the text at the same
    pattern.  ``wanted`` is an optional array of rule names to which a row's scan
    is limited.
    """
    none = F.array().cast("array<string>")
    found = df
    for i, rule in enumerate(rules):
        hits = F.regexp_extract_all(F.col(text), F.lit(rule.pattern), F.lit(0))
        use = F.col(text).isNotNull()
        if rule.signs:
            use = use & (F.translate(text, rule.signs, "") != F.col(text) if len(rule.signs) > 2 else
                         F.col(text).contains(rule.signs[0]) | F.col(text).contains(rule.signs[-1]))
        if wanted is not None:
            use = use & F.array_contains(wanted, rule.name)
        found = found.withColumn(f"_hits{i}", F.when(use, hits).otherwise(none))

    def pieces(i: int, rule: Rule) -> Column:
        hits = F.col(f"_hits{i}")
        gaps = F.slice(F.split(F.col(text), rule.pattern, -1), F.lit(1), F.size(hits))
        made = F.zip_with(gaps, hits, lambda gap, hit: F.struct(
            F.lit(rule.name).alias("rule"), F.length(gap).alias("gap"), F.length(hit).alias("length"),
            rule.accept(hit).alias("accepted"), F.right(gap, F.lit(context)).alias("before"), hit.alias("value")))
        return F.when(F.size(hits) > 0, made).otherwise(
            F.array().cast(f"array<struct<{PLACE},before:string,value:string>>"))

    kept = [c for c in df.columns if c != text]
    return found.select(*kept, F.flatten(F.array(*[pieces(i, r) for i, r in enumerate(rules)])).alias("matches"))


def located(scanned: DataFrame, key: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per accepted match: ``key, rule, kind, rank, start, end``, and
    ``before, value`` if the matches still have them.  Places count code points
    from 0 and ``end`` is exclusive.  ``rank`` is the rule's place in the list."""
    so_far = (Window.partitionBy(key, "rule").orderBy("nth")
                    .rowsBetween(Window.unboundedPreceding, 0))
    rows = (scanned.select(key, F.posexplode("matches").alias("nth", "match"))
                   .select(key, "nth", "match.*")
                   .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far)))
    kind, rank = F.lit(""), F.lit(-1)
    for i, rule in enumerate(rules):
        here = F.col("rule") == rule.name
        kind = F.when(here, F.lit(rule.kind)).otherwise(kind)
        rank = F.when(here, F.lit(i)).otherwise(rank)
    return (rows.filter("accepted")
                .select(key, "rule", kind.alias("kind"), rank.alias("rank"),
                        (F.col("end") - F.col("length")).alias("start"), "end",
                        *[c for c in ("before", "value") if c in rows.columns]))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of sorted ``(start, rank, end, kind)`` spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def summarised(found: DataFrame, key: str, base: Sequence[str]) -> DataFrame:
    """Per ``key``: ``spans`` and ``base_spans`` as text, and ``n_<kind>`` of each
    base kind."""
    span = F.struct("start", "rank", "end", "kind")
    all_spans = F.sort_array(F.collect_list(span))
    return (found.groupBy(key)
                 .agg(all_spans.alias("all"), *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in base])
                 .select(key, span_list(F.col("all")).alias("spans"),
                         span_list(F.filter("all", lambda s: s["kind"].isin(list(base)))).alias("base_spans"),
                         *[f"n_{k}" for k in base]))


def span_report(docs: DataFrame, found: DataFrame, key: str, base: Sequence[str]) -> DataFrame:
    """Join span summaries back to all documents; one without spans has zero
    counts and empty lists."""
    empty = {f"n_{k}": F.coalesce(F.col(f"n_{k}"), F.lit(0)) for k in base}
    base_spans = F.coalesce("base_spans", F.lit(""))
    return (docs.join(found, key, "left").withColumns(empty)
                .select(*docs.columns, *empty, F.sha2(base_spans, 256).alias("base_sha256"),
                        F.coalesce("spans", F.lit("")).alias("spans")))
