"""Quality rules learned as a decision list from labelled documents.

Sequential covering grows one conjunction of thresholds at a time on two thirds
of the labelled rows, prunes it on the rest, removes the rows it covers and goes
on.  The ordered rules become one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.llm.wordhash import SPACE, window_hashes, word_hashes

WINDOW = 8  # words
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct", "n_capitals", "n_marks", "n_lines")
_symbol, _capital, _mark = (np.isin(np.arange(256), np.frombuffer(x, np.uint8))
                            for x in (SYMBOLS, bytes(range(65, 91)), b"!?"))


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a window of words found twice or more."""
    windows = window_hashes(words, WINDOW)
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(windows) + 1, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(len(words) + 1, np.int64)
    found = np.flatnonzero(twice)
    np.add.at(change, found, 1)
    np.add.at(change, found + WINDOW, -1)
    return int((np.cumsum(change) > 0).sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; zeros for null."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    data, words = np.frombuffer(raw, np.uint8), word_hashes(raw)
    lines = [line for line in raw.split(b"\n") if line.strip(b" \t\x0b\x0c\r")]
    return (len(words), int(((data & 0xC0) != 0x80).sum() - SPACE[data].sum()), int(_symbol[data].sum()),
            len(lines) - len(set(lines)), repeated_words(words), len(np.unique(words)),
            int(_capital[data].sum()), int(_mark[data].sum()), len(lines))


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def text_counts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for part in texts:
        yield pd.DataFrame([count_text(t) for t in part], columns=list(COUNTS), dtype="int64")


def statistics(counts: str) -> dict[str, Column]:
    """Shares and means of a text that rules may test; never null."""
    c = lambda name: F.col(f"{counts}.{name}")
    per = lambda part, whole: c(part) / F.greatest(c(whole), F.lit(1))
    return {"symbol_share": per("n_symbols", "word_chars"), "distinct_share": per("n_distinct", "n_words"),
            "repeat_share": per("n_repeat_words", "n_words"), "duplicate_lines": per("n_dup_lines", "n_lines"),
            "capital_share": per("n_capitals", "word_chars"), "mark_share": per("n_marks", "word_chars"),
            "word_length": per("word_chars", "n_words"), "line_words": per("n_words", "n_lines")}


@dataclass(frozen=True)
class Test:
    """``name`` above (or at most) ``limit``."""

    name: str
    above: bool
    limit: float

    def holds(self, x):
        return x > self.limit if self.above else x <= self.limit


Rule = tuple[Test, ...]


def covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    hit = np.ones(len(rows), bool)
    for test in rule:
        hit &= test.holds(rows[test.name].to_numpy())
    return hit


def grow(rows: pd.DataFrame, bad: np.ndarray, names: list[str], most_tests: int, steps: int = 32) -> Rule:
    """Add the test with the largest information gain until no good row is covered
    or the rule has ``most_tests``."""
    rule: list[Test] = []
    alive = np.ones(len(rows), bool)
    while (alive & ~bad).any() and len(rule) < most_tests:
        p, n = (alive & bad).sum(), (alive & ~bad).sum()
        best, gain = None, 1e-9
        for name in names:
            values = rows[name].to_numpy()
            for limit in np.unique(np.quantile(values[alive], np.linspace(0, 1, steps + 1))):
                for above in (True, False):
                    hit = alive & Test(name, above, float(limit)).holds(values)
                    more = (hit & bad).sum()
                    if more:
                        won = more * (np.log2(more / hit.sum()) - np.log2(p / (p + n)))
                        if won > gain:
                            best, gain = Test(name, above, float(limit)), won
        if best is None:
            break
        # Put the limit halfway between the rows on its two sides.
        values = rows[best.name].to_numpy()
        hit = best.holds(values)
        inner, outer = values[alive & hit], values[alive & ~hit]
        if len(outer):
            sides = (outer.max(), inner.min()) if best.above else (inner.max(), outer.min())
            best = Test(best.name, best.above, float(sum(sides) / 2))
        rule.append(best)
        alive &= hit
    return tuple(rule)


def learn_rules(rows: pd.DataFrame, names: list[str], least_precision: float = 0.95, least_rows: int = 3,
                most_rules: int = 16, most_tests: int = 4) -> list[Rule]:
    """Ordered rules for rows with ``bad`` set.

    A rule must be right for ``least_precision`` of the labelled rows that it
    covers, in the growing and in the pruning part, so that good documents stay.
    At most ``most_rules`` rules of at most ``most_tests`` tests are tried, which keeps
    the list short enough to read.
    """
    rules: list[Rule] = []
    pruning = np.arange(len(rows)) % 3 == 2
    for _ in range(most_rules):
        bad = rows["bad"].to_numpy(bool)
        growing = rows[~pruning]
        if bad[~pruning].sum() < least_rows:
            break
        rule = grow(growing, bad[~pruning], names, most_tests)

        def worth(r: Rule) -> tuple[float, int]:
            hit = covered(r, rows[pruning])
            right = (hit & bad[pruning]).sum()
            return (2 * right - hit.sum()) / max(hit.sum(), 1), -len(r)

        if not rule:
            break
        rule = max((rule[:i] for i in range(1, len(rule) + 1)), key=worth)
        hit = covered(rule, rows)
        if (hit & bad).sum() >= max(least_rows, least_precision * hit.sum()):
            rules.append(rule)
        else:
            hit &= bad  # no good rule for these; look for others without them
        rows, pruning = rows[~hit], pruning[~hit]
    return rules


def labelled_statistics(docs: DataFrame, labels: DataFrame, most_rows: int, text: str, doc_id: str) -> pd.DataFrame:
    """Statistics of at most ``most_rows`` labelled documents, chosen by hashed id.

    The chosen ids, at most ``most_rows`` pairs of numbers, go to every executor, so
    that the texts stay where they are.
    """
    chosen = (labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
                    .select(F.col("doc_id").alias("_labelled"), "quality")
                    .orderBy(F.xxhash64("_labelled"), "quality").limit(most_rows))
    rows = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
                .join(F.broadcast(chosen), F.col("_id") == F.col("_labelled"))
                .select("_id", "quality", text_counts("_text").alias("counts")))
    values = statistics("counts")
    return (rows.select("_id", (F.col("quality") == 0).alias("bad"), *[v.alias(k) for k, v in values.items()])
                .toPandas().sort_values("_id").reset_index(drop=True))


def judge(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
          most_rows: int = 20_000, most_rules: int = 16, most_tests: int = 4) -> DataFrame:
    """Every document as ``doc`` with its ``counts``, ``base_failed`` and ``kept``.

    Texts of under 20 words, or with over 30% of their words in repeated windows,
    fail at once; the learned rules judge the others.  ``labels`` has ``doc_id`` and
    ``quality`` (0 for poor); at most ``most_rows`` of them train the rules, and
    without any poor ones every text that passes the base is kept.  There are at most
    ``most_rules`` rules of ``most_tests`` tests each.
    """
    rows = labelled_statistics(docs, labels, most_rows, text, doc_id)
    values = statistics("counts")
    verdict = F.lit(True)
    for rule in reversed(learn_rules(rows, list(values), most_rules=most_rules, most_tests=most_tests)):
        hit = F.lit(True)
        for test in rule:
            hit = hit & test.holds(values[test.name])
        verdict = F.when(hit, False).otherwise(verdict)
    n, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    packed = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return (docs.select(packed.alias("doc"), text_counts(F.col(text)).alias("counts"))
                .withColumn("base_failed", (n < 20) | (100 * repeated > 30 * n))
                .withColumn("kept", ~F.col("base_failed") & verdict))
