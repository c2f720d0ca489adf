"""Document fingerprints as homomorphic multiset hashes of their paragraphs.

Every paragraph is hashed to a wide vector; a document's fingerprint is the sum
of its paragraphs' vectors, each lane modulo a power of two.  Sums do not depend
on order, and a paragraph is inserted or deleted by adding or subtracting its
vector.  The first lanes hash the paragraph as a whole and decide equality.  The
others count its pairs of neighbouring words with hashed signs, which keeps the
likeness of two documents readable from their sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHOLE_LANES = 8  # modulo 2**32, from whole paragraphs
PAIR_LANES = 62  # modulo 2**32, from pairs of words
EVEN = 0x80000001  # the two bits that one masked hash gives


def paragraph_sums(text: Column) -> Column:
    """The whole-paragraph lanes: sums of seeded hashes modulo 2**32."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: p.rlike(r"[^\x20\x09-\x0D]"))
    start = F.array(*[F.lit(0).cast("long")] * WHOLE_LANES)
    return F.aggregate(lines, start, lambda sums, p: F.array(*[
        (sums[i] + F.xxhash64(p, F.lit(i)).bitwiseAND(F.lit(0xFFFFFFFF))).bitwiseAND(F.lit(0xFFFFFFFF)) for i in range(WHOLE_LANES)]))


def pair_sums(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``pairs``, the signed pair lanes: for each lane, the pairs whose hash
    has the lane's bit set, twice, less all pairs.  Texts without a pair are left out."""
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+|\n"), F.lit(0))
    pairs = (texts.withColumn("words", words).select(*keys, F.explode(F.zip_with(
                      "words", F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0))),
                      lambda a, b: F.when((a != "\n") & (b != "\n"), F.xxhash64(a, b)))).alias("hash"))
                  .filter(F.col("hash").isNotNull()))
    # Each sum adds two lanes at once, 31 bits apart: a text can't hold enough
    # words to carry from the lower lane into the upper one.
    both = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(EVEN))).alias(f"b{i}") for i in range(31)]
    lanes = [side for i in range(31) for side in (F.col(f"b{i}").bitwiseAND(F.lit(0x7FFFFFFF)),
                                                  F.shiftright(f"b{i}", 31))]
    return (pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *both)
                 .select(*keys, F.array(*[(2 * lane - F.col("n")).bitwiseAND(F.lit(0xFFFFFFFF))
                                          for lane in lanes]).alias("pairs")))


def combined(lanes: Column, change: Column, sign: int) -> Column:
    return F.zip_with(lanes, change, lambda a, b: (a + sign * b).bitwiseAND(F.lit(0xFFFFFFFF)))


def with_paragraph(whole: Column, pairs: Column, paragraph_whole: Column, paragraph_pairs: Column) -> tuple[Column, Column]:
    """Both groups of lanes after a paragraph with these lanes joins the document."""
    return combined(whole, paragraph_whole, 1), combined(pairs, paragraph_pairs, 1)


def without_paragraph(whole: Column, pairs: Column, paragraph_whole: Column, paragraph_pairs: Column) -> tuple[Column, Column]:
    """Both groups of lanes after a paragraph with these lanes leaves the document."""
    return combined(whole, paragraph_whole, -1), combined(pairs, paragraph_pairs, -1)


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, whole, pairs``: the two groups of lanes of each text; texts without
    a pair of words have zeros there."""
    none = F.array_repeat(F.lit(0).cast("long"), PAIR_LANES)
    return (texts.select(*keys, paragraph_sums(F.col("text")).alias("whole"))
                 .join(pair_sums(texts, keys), keys, "left")
                 .withColumn("pairs", F.coalesce("pairs", none)))


def as_text(whole: Column, pairs: Column) -> Column:
    """The fingerprint as hexadecimal digits."""
    return F.concat(F.array_join(F.transform(whole, lambda x: F.lpad(F.hex(x), 8, "0")), ""),
                    F.array_join(F.transform(pairs, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def likeness(whole: Column, pairs: Column, other_whole: Column, other_pairs: Column) -> Column:
    """Estimated share of word pairs that two documents have in common, 0 to 1:
    twice their product over the sum of their squares."""
    signed = lambda x: F.when(x >= 0x80000000, x - 0x100000000).otherwise(x).cast("double")
    add = lambda total, x: total + x
    product = F.aggregate(F.zip_with(pairs, other_pairs, lambda a, b: signed(a) * signed(b)), F.lit(0.0), add)
    squares = F.aggregate(F.zip_with(pairs, other_pairs, lambda a, b: signed(a) * signed(a) + signed(b) * signed(b)),
                          F.lit(0.0), add)
    near = F.when(squares > 0, 2 * product / squares).otherwise(F.lit(0.0))
    return (F.when((whole == other_whole) & (pairs == other_pairs), F.lit(1.0))
             .otherwise(F.least(F.greatest(near, F.lit(0.0)), F.lit(1.0))))


def in_ranges(rows: DataFrame, ranges: int) -> DataFrame:
    """Add ``range``: the number of the range of ``rank`` that a row lies in, with ranges
    of about equally many rows.

    The boundaries, one for each range, travel in the plan; a row is first placed among
    every fiftieth of them, then among the fifty that follow.
    """
    steps = [i / ranges for i in range(1, ranges)]
    bounds = (rows.agg(F.percentile_approx("rank", steps, 10 * ranges)).first()[0] if steps else None) or []
    groups = [bounds[i:i + 50] for i in range(0, len(bounds), 50)]
    below = lambda values: F.size(F.filter(values, lambda b: b < F.col("rank")))
    if not groups:
        return rows.withColumn("range", F.lit(0))
    heads = F.array(*[F.lit(g[0]).cast("long") for g in groups])
    inner = F.array(*[F.array(*[F.lit(b).cast("long") for b in g]) for g in groups])
    return (rows.withColumn("group", F.greatest(below(heads) - 1, F.lit(0)))
                .withColumn("range", 50 * F.col("group") + below(F.get(inner, F.col("group")))).drop("group"))


def with_next(rows: DataFrame, value: Column) -> DataFrame:
    """Add ``nth``, a row's place in its ``range`` by ``rank`` and ``tie``, and ``next``: ``value``
    of the row that follows in the whole table; the last row is followed by the first.

    Each range also gets the first row of the range after it, so that it can look ahead
    by itself.  There are no more such rows than ranges, save for repeated ones.
    """
    around = Window.orderBy("range")
    tops = rows.groupBy("range").agg(F.min(F.struct("rank", "tie")).alias("top"))
    tops = tops.select((F.coalesce(F.lag("range").over(around), F.max("range").over(Window.partitionBy()))).alias("before"),
                       "top.rank", "top.tie")
    guests = rows.join(F.broadcast(tops), ["rank", "tie"]).withColumn("range", F.col("before")).select(*rows.columns)
    order = Window.partitionBy("range").orderBy("guest", "rank", "tie")
    both = rows.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    return (both.withColumn("next", F.lead(value).over(order)).withColumn("nth", F.row_number().over(order))
                .filter(~F.col("guest")).drop("guest"))
