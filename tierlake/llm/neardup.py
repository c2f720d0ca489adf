"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Texts with the same set of word shingles form one class.  Each class gets a
MinHash signature; classes that agree in a band of it are candidates.  Candidates
are compared one batch of hashes at a time, and a pair is dropped as soon as the
posterior chance that it is similar enough falls below the chosen miss
probability.  The survivors are compared on their full sets.

Every band bucket is first settled against one leader, which links large groups
of copies with one comparison per member.  Only buckets that still hold several
groups go on: their members meet in blocks, first by signature alone.  Members with a
likely partner in another group meet again with their full sets, and only links that
join two groups are returned.  What moves between tasks is a few hundred bytes for
each member of such a bucket, and full sets only for likely partners.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.llm.common import Workspace, possibly_in, stored, with_group
from tierlake.llm.wordhash import mixed, window_hashes, word_hashes

BANDS, ROWS = 40, 6
HASHES = BANDS * ROWS
BATCH = 24  # hashes compared at a time
SHORT = np.uint8  # the part of each hash that is kept for comparisons
_factors = np.random.default_rng(7).integers(1, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text's words, ASCII letters in
    lower case; a text with fewer words is one shingle, one without words has none."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else np.zeros(0, np.uint64)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    upper = (hashes >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(upper), 1024):
        np.minimum(lowest, (upper[at:at + 1024, None] * _factors).min(axis=0), out=lowest)
    return lowest


def set_key(hashes: np.ndarray) -> int:
    """A signed 64-bit name of a set: the mixed sum of its members."""
    total = mixed(mixed(hashes).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(hashes)))
    return int(total.view(np.int64)[0])


def describe(frames: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """Each text's set in brief: its size and name, the buckets of its signature's bands,
    and the signature in short."""
    for frame in frames:
        sets = [shingles(t, width) for t in frame["text"]]
        full = [signature(s) if len(s) else None for s in sets]
        yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "text_key": frame["text_key"],
                            "n_shingles": [len(s) for s in sets], "set_key": [set_key(s) for s in sets],
                            "bands": [None if x is None else buckets_of(x).tobytes() for x in full],
                            "short": [None if x is None else x.astype(SHORT).tobytes() for x in full]})


def buckets_of(hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    parts = hashes.reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = mixed(keys + parts[:, i])
    return keys


def band_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each class and band: the band's key as its bucket."""
    for frame in frames:
        yield pd.DataFrame({"bucket": np.frombuffer(b"".join(frame["bands"]), np.int64),
                            "set_key": np.repeat(frame["set_key"].to_numpy(), BANDS)})


@lru_cache(maxsize=8)
def least_matches(similarity: float, miss: float, chance: float) -> np.ndarray:
    """For each batch, the fewest equal hashes with which a pair may go on.

    With a uniform prior, a pair with ``m`` of ``n`` equal hashes has a Beta(m + 1,
    n - m + 1) posterior; below the returned count, less than ``miss`` of it lies at
    or above ``similarity``.  ``chance`` is the share of unequal values that agree in
    the part of each hash that is compared.
    """
    grid = np.linspace(0.0005, 0.9995, 1000)
    agree = grid + (1 - grid) * chance
    found = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        weight = m * np.log(agree) + (n - m) * np.log1p(-np.minimum(agree, 1 - 1e-12))
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        tail = weight[:, grid >= similarity].sum(axis=1) / weight.sum(axis=1)
        found.append(int(np.argmax(tail >= miss)))
    return np.array(found)


def survivors(left: np.ndarray, right: np.ndarray, similarity: float, miss: float) -> np.ndarray:
    """Which rows of two equally long lists of signatures stay candidates after
    all batches."""
    alive, equal = np.arange(len(left)), np.zeros(len(left), np.int64)
    chance = 2.0 ** (-8 * left.dtype.itemsize)
    for i, least in enumerate(least_matches(similarity, miss, chance)):
        part = slice(i * BATCH, (i + 1) * BATCH)
        equal[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
        alive = alive[equal[alive] >= least]
    keep = np.zeros(len(left), bool)
    keep[alive] = True
    return keep


def signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), SHORT).reshape(len(column), HASHES)


def test_pairs(frames: Iterator[pd.DataFrame], similarity: float, miss: float) -> Iterator[pd.DataFrame]:
    for frame in frames:
        keep = survivors(signatures(frame["left_short"]), signatures(frame["right_short"]), similarity, miss)
        yield frame.loc[keep, ["a", "b"]]


def similar(own: np.ndarray, others: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of several sorted sets have at least ``similarity`` to one set; none is empty."""
    if not others:
        return np.zeros(0, bool)
    sizes, members = np.array([len(x) for x in others]), np.concatenate(others)
    known = own[np.minimum(np.searchsorted(own, members), len(own) - 1)] == members
    common = np.add.reduceat(known.astype(np.int64), np.cumsum(sizes) - sizes)
    return common >= similarity * (len(own) + sizes - common) - 1e-9


def partners(key: tuple, left: pd.DataFrame, right: pd.DataFrame, similarity: float, miss: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of one block of a bucket, the likely partners in another block that
    lie in another group.

    A pair that shares several buckets is tested in that of its first equal band.
    """
    if left.empty or right.empty:
        return
    one, other = signatures(left["short"]), signatures(right["short"])
    one_bands, other_bands = (np.frombuffer(b"".join(x["bands"]), np.int64).reshape(-1, BANDS) for x in (left, right))
    own, groups = left["group"].to_numpy(), right["group"].to_numpy()
    for i in range(len(left)):
        apart = np.flatnonzero(groups != own[i])
        apart = apart[survivors(np.broadcast_to(one[i], (len(apart), HASHES)), other[apart], similarity, miss)]
        apart = apart[one_bands[i][(other_bands[apart] == one_bands[i]).argmax(axis=1)] == key[0]]
        if len(apart):
            yield i, apart


def likely_block(key: tuple, left: pd.DataFrame, right: pd.DataFrame, similarity: float, miss: float) -> pd.DataFrame:
    """Members of two blocks that have a likely partner in the other."""
    found = {}
    for i, others in partners(key, left, right, similarity, miss):
        found |= dict.fromkeys([left["set_key"].iat[i], *right["set_key"].to_numpy()[others]])
    return pd.DataFrame({"bucket": key[0], "set_key": list(found)}, dtype="int64")


def link_block(key: tuple, left: pd.DataFrame, right: pd.DataFrame, similarity: float, miss: float) -> pd.DataFrame:
    """Links between two blocks of a bucket that join groups still apart.

    Groups that a link joins count as one from then on, so there are fewer links
    than rows.
    """
    found = []
    names, ids = left["set_key"].to_numpy(), right["set_key"].to_numpy()
    own, groups = left["group"].to_numpy(copy=True), right["group"].to_numpy(copy=True)
    sets = [np.frombuffer(x, np.uint64) for x in right["shingles"]]
    for i, apart in partners(key, left, right, similarity, miss):
        apart = apart[groups[apart] != own[i]]
        for j in apart[similar(np.frombuffer(left["shingles"].iat[i], np.uint64), [sets[j] for j in apart], similarity)]:
            joined = groups[j]
            if joined != own[i]:
                found.append((min(names[i], ids[j]), max(names[i], ids[j])))
                groups[groups == joined] = own[i]
                own[own == joined] = own[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def exact_links(_: tuple, pairs: pd.DataFrame, own: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """The pairs of one class whose full sets are similar enough."""
    if pairs.empty or own.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    others = [np.frombuffer(x, np.uint64) for x in pairs["shingles"]]
    return pairs.loc[similar(np.frombuffer(own["own"].iloc[0], np.uint64), others, similarity), ["a", "b"]]


def full_sets(frames: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """Each row with the whole set of shingles of its text in the text's place."""
    for frame in frames:
        yield frame.drop(columns="text").assign(shingles=[shingles(t, width).tobytes() for t in frame["text"]])


class Verifier:
    """Full shingle sets of classes, and pairs of classes confirmed on them."""

    def __init__(self, work: Workspace, texts: DataFrame, classes: DataFrame, width: int, similarity: float, block: int) -> None:
        self.work, self.texts, self.classes = work, texts, classes
        self.width, self.similarity, self.block = width, similarity, block

    def sets(self, needed: DataFrame) -> DataFrame:
        """``needed``, which has one row for each class, with the classes' ``shingles``.

        They come from one text of each class, which it names by id and text, so all other
        texts stay where they are."""
        others = [c for c in needed.columns if c != "set_key"]
        chosen = self.work.store(self.classes.select("set_key", "text_key", "doc_id").join(needed, "set_key"), "chosen-texts")
        texts = possibly_in(self.texts, chosen, ["text_key", "doc_id"])
        same = (texts["text_key"] == chosen["text_key"]) & texts["doc_id"].eqNullSafe(chosen["doc_id"])
        found = texts.join(chosen, same).groupBy("set_key").agg(*[F.first(c).alias(c) for c in (*others, "text")])
        schema = T.StructType([*found.drop("text").schema.fields, T.StructField("shingles", T.BinaryType())])
        return self.work.store(found.mapInPandas(partial(full_sets, width=self.width), schema), "sets")

    def links(self, pairs: DataFrame) -> DataFrame:
        """Bring every pair's second set to its first; a class with many pairs is
        split into parts.

        A set carries the list of the parts that it has to meet, at most one for each band."""
        pairs = self.work.store(pairs.distinct(), "candidate-pairs")
        parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / self.block).alias("parts"))
        meets = pairs.join(parts, "a").select(F.col("b").alias("set_key"), "a", F.pmod(F.xxhash64("b"), "parts").alias("part"), F.lit(0).alias("parts"))
        leads = parts.select(F.col("a").alias("set_key"), F.lit(None).alias("a"), F.lit(None).alias("part"), "parts")
        every = F.collect_list(F.when(F.col("a").isNotNull(), F.struct("a", "part")))
        needed = (meets.unionByName(leads).groupBy("set_key").agg(every.alias("meets"), F.max("parts").alias("parts"))
                       .select("set_key", F.col("meets.a").alias("with"), F.col("meets.part").alias("in_part"), "parts"))
        sets = self.sets(needed)
        second = (sets.select(F.col("set_key").alias("b"), "shingles", F.explode(F.arrays_zip("with", "in_part")).alias("meet"))
                      .select(F.col("meet.with").alias("a"), F.col("meet.in_part").alias("part"), "b", "shingles"))
        first = (sets.filter("parts > 0")
                     .select(F.col("set_key").alias("a"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                             F.col("shingles").alias("own")))
        return self.work.store(second.groupBy("a", "part").cogroup(first.groupBy("a", "part"))
                               .applyInPandas(partial(exact_links, similarity=self.similarity), "a long, b long"), "links")


def components(work: Workspace, links: DataFrame) -> DataFrame:
    """``set_key, group``: the smallest name that links reach, for linked classes.

    Each turn gives every class the smallest group among its neighbours and then
    that group's own group, so paths shrink by half at least.
    """
    edges = work.store(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                        .distinct(), "edges")
    state = work.store(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("group"))
                        .withColumnRenamed("a", "set_key"), "groups")
    while True:
        near = (edges.join(state, edges["b"] == state["set_key"]).groupBy("a").agg(F.min("group").alias("near")))
        closer = (state.join(near, state["set_key"] == near["a"])
                       .select("set_key", F.col("group").alias("old"), F.least("group", "near").alias("step")))
        jump = state.select(F.col("set_key").alias("step"), F.col("group").alias("far"))
        new = work.store(closer.join(jump, "step", "left").select(
            "set_key", "old", F.least("step", F.coalesce("far", "step")).alias("group")), "groups")
        state = new.select("set_key", "group")
        if new.filter("old <> group").isEmpty():
            return state


def duplicate_groups(docs: DataFrame, width: int = 5, similarity: float = 0.8, miss: float = 1e-6,
                     text: str = "text", doc_id: str = "doc_id", block: int = 512) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``similarity`` or more.

    Returns one row per document: ``doc_id, text_key, n_shingles`` and
    ``component_id``, the smallest id that links reach.  Documents without words
    link with nothing, not even each other.  Rows without an id take part like
    others; a group of only such rows has no component id.

    ``miss`` holds for each batch of hashes.  Over all batches, 1e-6 loses fewer than
    one in 100,000 pairs right at the limit, about as few as the bands do.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_key"))
    work = Workspace(docs.sparkSession, "near-duplicates")
    described = work.store(texts.mapInPandas(
        partial(describe, width=width),
        "doc_id long, text_key long, n_shingles long, set_key long, bands binary, short binary"), "signatures")
    row = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))).alias("row")
    classes = work.store(described.filter("n_shingles > 0").groupBy("set_key").agg(
        row, F.min("text_key").alias("any"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("short").alias("short"))
        .select("set_key", F.coalesce("row.text_key", "any").alias("text_key"), "row.doc_id", "copies", "bands", "short"), "classes")
    verifier = Verifier(work, texts, classes, width, similarity, block)

    members = classes.select("set_key", "bands").mapInPandas(band_keys, "bucket long, set_key long")
    leaders = members.groupBy("bucket").agg(F.min("set_key").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    shared = work.store(members.join(leaders, "bucket").select("bucket", "leader", "set_key"), "buckets")
    sign = classes.select("set_key", "short")
    to_leader = shared.filter("leader <> set_key").select(F.col("leader").alias("a"), F.col("set_key").alias("b")).distinct()
    tested = (to_leader.join(sign.toDF("a", "left_short"), "a").join(sign.toDF("b", "right_short"), "b")
                       .mapInPandas(partial(test_pairs, similarity=similarity, miss=miss), "a long, b long"))
    links = verifier.links(tested)
    groups = components(work, links)

    # Buckets in which several groups remain: all members meet those outside the
    # bucket's largest group, in blocks.
    grouped = shared.join(groups, "set_key", "left").withColumn("group", F.coalesce("group", "set_key"))
    sizes = work.store(grouped.groupBy("bucket", "group").agg(F.count("*").alias("n")), "bucket-groups")
    mixed_up = (sizes.groupBy("bucket").agg(F.max_by("group", F.struct("n", "group")).alias("main"),
                                            F.count("*").alias("groups"), F.sum("n").alias("all"), F.max("n").alias("most"))
                     .filter("groups > 1"))
    unsettled = work.store(grouped.join(mixed_up, "bucket").select(
        "bucket", "set_key", "group", "main",
        F.ceil((F.col("all") - F.col("most")) / block).cast("int").alias("left_blocks"),
        F.ceil(F.col("all") / block).cast("int").alias("right_blocks")), "unsettled")
    rest = work.store(unsettled.join(possibly_in(classes.select("set_key", "bands", "short"), unsettled, ["set_key"]), "set_key"), "unsettled-signatures")

    def meet(rows: DataFrame, test: Callable, schema: str) -> DataFrame:
        place = lambda count: F.pmod(F.xxhash64("set_key", F.lit(3)), F.col(count)).cast("int")
        every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        columns = [c for c in rows.columns if c not in ("bucket", "main", "left_blocks", "right_blocks")]
        outside = rows.filter("group <> main").select("bucket", place("left_blocks").alias("x"), every("right_blocks").alias("y"), *columns)
        anyone = rows.select("bucket", every("left_blocks").alias("x"), place("right_blocks").alias("y"), *columns)
        keys = ["bucket", "x", "y"]
        return (outside.groupBy(*keys).cogroup(anyone.toDF(*anyone.columns).groupBy(*keys))
                       .applyInPandas(partial(test, similarity=similarity, miss=miss), schema))

    likely = work.store(meet(rest, likely_block, "bucket long, set_key long").distinct(), "likely")
    close = (possibly_in(rest, likely, ["bucket", "set_key"]).join(likely, ["bucket", "set_key"])
             .join(verifier.sets(likely.select("set_key").distinct()), "set_key"))
    more = meet(work.store(close, "close"), link_block, "a long, b long")
    groups = components(work, links.unionByName(work.store(more, "more-links")))

    named = classes.select("set_key", "doc_id", "copies").join(groups, "set_key", "left").withColumn("group", F.coalesce("group", "set_key"))
    smallest = named.groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("members"))
    found = work.store(with_group(work.store(named, "named"), smallest, "group", "members").select("set_key", "copies", "component_id"), "components")
    columns = ["doc_id", "text_key", "n_shingles", "component_id"]
    wordless = described.filter("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    result = stored(with_group(described.filter("n_shingles > 0"), found, "set_key", "copies").select(*columns)
                    .unionByName(wordless.select(*columns)), "duplicate-groups")
    work.remove()
    return result


def without_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents with one row of each group left, columns as they are.

    The row with the smallest id stays, and one of several rows that share it or
    that are a group without any id.  Documents without words all stay.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    # The row number breaks ties of the id, so ids and rows are searched as one.
    ranked = rows.select(F.col(text).alias("text"), F.col("_row").alias("row"), F.col(doc_id).alias("id"))
    groups = duplicate_groups(ranked, text="text", doc_id="row", **options)
    best = (groups.filter("n_shingles > 0").join(ranked.select("row", "id"), groups["doc_id"] == F.col("row"))
                  .groupBy("component_id").agg(F.min_by("row", F.struct(F.col("id").isNull(), "id", "row")).alias("_row")))
    wordless = groups.filter("n_shingles = 0").select(F.col("doc_id").alias("_row"))
    return rows.join(best.select("_row").unionByName(wordless), "_row", "left_semi").select(*docs.columns)
