"""Mixing, sharding, packing, token files and page text: laws, round trips and
brute force.  All documents and pages here are made up for the tests."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierlake.llm.common import possibly_in, word_count
from tierlake.llm.mixing import FADING, RISING, in_training_order, mixed_corpus, plan_mix
from tierlake.llm.packing import best_fit, least_bins, pack, token_pieces
from tierlake.llm.pages import main_text
from tierlake.llm.sharding import shard_by_size
from tierlake.llm.tokenfiles import TokenFile, read_checksums, write_token_files
from tierlake.llm.tokenization import CachedTokenizer, vocabulary

DOCS = "doc_id long, text string, source string, size long, shard string"


def frame(spark, rows):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, s, 1, "x") for i, t, s in rows], DOCS)


def moves(df, column):
    """How often the plan of ``df`` shuffles the rows that it scans with ``column``."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(re.match(r"[^A-Za-z*]*", line)[0]) for line in lines]
    at = next(i for i, line in enumerate(lines) if "Scan ExistingRDD" in line and column in line)
    above, level = [], depth[at]
    for i in range(at, -1, -1):
        if depth[i] < level:
            above.append(lines[i])
            level = depth[i]
    return sum(" Exchange " in f" {line.lstrip(' :+-')}" for line in above)


def test_sources_meet_their_targets(spark):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join("w" * int(n)), "big" if i % 3 else f"s{i % 5}" if i % 5 else None)
            for i, n in enumerate(rng.integers(0, 90, 600))]
    rows += [(None, None, "big"), (7, "again again", "big"), (7, "again again", "big")]
    planned = plan_mix(frame(spark, rows), word_count(F.col("text"))).select(
        "doc.doc_id", "doc.source", "size", "source_size", "target", "taken", "uses").toPandas()
    assert len(planned) == len(rows)
    sources = planned.groupby("source", dropna=False).agg(
        size=("size", "sum"), stated=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (sources["size"] == sources.stated).all() and (abs(sources.taken - sources.target) <= 1).all()
    assert abs(sources.target.sum() - 1.5 * sources["size"].sum()) < 1e-6
    assert (planned.taken <= 2 * planned["size"]).all()

    # The same targets by resharing what lies above the limit until nothing does.
    names = sorted({r[2] for r in rows if r[2]}) + [None]
    size = {n: sum(len((t or "").split()) for _, t, s in rows if s == n) for n in names}
    weight, target = {n: (3, 1, 2)[i % 3] for i, n in enumerate(names)}, dict.fromkeys(names, 0.0)
    left, open_names = 1.5 * sum(size.values()), list(names)
    while left > 1e-9:
        share, left, whole = left, 0.0, sum(weight[n] for n in open_names)
        for n in list(open_names):
            target[n] += share * weight[n] / whole
            if target[n] > 2 * size[n]:
                left += target[n] - 2 * size[n]
                target[n] = 2 * size[n]
                open_names.remove(n)
    for name, row in sources.iterrows():
        assert row.target == pytest.approx(target[name if isinstance(name, str) else None])



def test_whole_documents_move_twice_into_a_mix(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = frame(spark, [(i, f"made up text {i}", "ab"[i % 2]) for i in range(40)])
        assert moves(mixed_corpus(docs), "text") == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_wanted_rows_are_picked_where_they_are(spark):
    rows = spark.createDataFrame([(i if i % 100 else None, str(i)) for i in range(20000)], "id long, text string")
    wanted = rows.filter("text % 10 = 0").select("id", "text")
    picked = possibly_in(rows, wanted, ["id", "text"])
    assert picked.columns == rows.columns and picked.exceptAll(wanted).count() < 2000
    assert wanted.exceptAll(picked).isEmpty()
    assert moves(picked, "text") == 0
    assert possibly_in(rows, wanted.limit(0), ["id"]).isEmpty()


def test_schedules_invert_their_demand(spark):
    times = spark.range(101).select((F.col("id") / 100).alias("share"))
    for schedule in (FADING, RISING):
        for row in times.select("share", schedule.moment(F.col("share")).alias("t")).collect():
            x = np.linspace(0, row["t"], 20_001)
            points = np.array(schedule.points)
            area = np.trapezoid(np.interp(x, points[:, 0], points[:, 1]), x)
            assert area / schedule.weight == pytest.approx(row["share"], abs=1e-6)


def test_training_order_repeats_and_cuts_texts(spark):
    docs = frame(spark, [(1, "a b c d", "x"), (2, " e\tf ", "x"), (3, "g h i", "y"), (4, None, "y")])
    plan = plan_mix(docs, word_count(F.col("text")))
    taken = {r["doc"]["doc_id"]: r["taken"] for r in plan.collect()}
    mixed = in_training_order(plan)
    assert mixed.columns == docs.columns
    words = [w for r in mixed.collect() for w in r["text"].split()]
    assert len(words) == sum(taken.values()) and taken[4] == 0
    docs = docs.unionByName(docs.limit(2))
    uses = mixed_corpus(docs).select("doc_id", "text").collect()
    taken = sum(r["taken"] for r in plan_mix(docs, word_count(F.col("text"))).collect())
    assert mixed_corpus(docs).columns == docs.columns and sum(len(r["text"].split()) for r in uses) == taken
    assert in_training_order(plan_mix(docs.limit(0), word_count(F.col("text")))).count() == 0


def test_shards_are_even_and_keep_equal_texts(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "x" * int(n), "s") for i, n in enumerate(rng.integers(0, 400, 3000))]
    rows += [(5000 + i, "copied text " * 10, "s") for i in range(1500)] + [(None, None, None), (1, "é", "s"), (1, "é", "s")]
    found = shard_by_size(frame(spark, rows), shards=8).toPandas()
    size = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and len(size) == 8
    assert size.max() - size.min() < 0.04 * size.mean()
    for _, part in found.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    assert sorted(found["size"]) == sorted(len((t or "").encode()) + 8 for _, t, _ in rows)
    assert set(found.text_crc32) == {zlib.crc32((t or "").encode()) for _, t, _ in rows}
    assert shard_by_size(frame(spark, rows).limit(0)).count() == 0


def test_groups_smaller_than_a_shard_stay_whole(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "y" * int(n) + str(i), "s") for i, n in enumerate(rng.integers(0, 400, 2000))]
    rows += [(10_000 * g + i, f"copy {g} " * 15, "s") for g in range(1, 60) for i in range(3 * g)]
    found = shard_by_size(frame(spark, rows), shards=8).toPandas()
    size = found.groupby("shard")["size"].sum()
    groups = found.groupby("text_crc32").agg(size=("size", "sum"), shards=("shard", "nunique"))
    assert groups["size"].max() > 0.1 * size.mean() and groups.shards.max() == 1
    assert len(size) == 8 and size.max() - size.min() < 0.05 * size.mean()


TRICKY = ["", " ", " a", "a ", "a  b", "a   b", "\n", "a\n\nb", "a\n\n\nb", "a \n b", "a\tb", "don't we're", "ΟΔΟΣ ΣΑΣ. İst",
          "123 abc123, 45.6!?", "éa ́b", "a\x1cb \x1c", "<|endoftext|> a", "\x00a", "word,, word.", "a\r\nb", "日本語 。 ok"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_ids_equal_the_tokenizer(name):
    rng = np.random.default_rng(1)
    parts = ["a", " ", "\n", "b.", ",", "'s", "é", "1", "\t", "X"]
    texts = TRICKY + ["".join(rng.choice(parts, 12)) for _ in range(3000)]
    cached = CachedTokenizer(vocabulary(name), most_words=500)
    for at in range(0, len(texts), 700):
        part = texts[at:at + 700]
        plain = cached.tokenizer.encode_batch(part, add_special_tokens=False)
        assert [list(x) for x in cached.encode(part)] == [e.ids for e in plain]


def test_best_fit_stays_near_the_bound():
    rng = np.random.default_rng(4)
    for high in (20, 60, 100):
        lengths = rng.integers(1, high + 1, 500)
        bins, free = best_fit(lengths, 100)
        assert (np.bincount(bins, lengths) + free == 100).all()
        assert least_bins(lengths, 100) <= len(free) <= 1.05 * least_bins(lengths, 100) + 1
    assert least_bins(np.array([51] * 10), 100) == 10


def test_pieces_fill_sequences_without_gaps(spark):
    rng = np.random.default_rng(6)
    rows = [(i, " ".join(rng.choice(["ab", "c", "hello,", "x"], int(n))), "s") for i, n in enumerate(rng.integers(0, 900, 300))]
    rows += [(None, None, None), (3, "", "s")]
    found = pack(token_pieces(frame(spark, rows), vocabulary("byte_bpe_50k.json"), capacity=256), capacity=256,
                 part_size=50).toPandas().sort_values(["sequence_id", "offset"])
    groups = found.groupby("sequence_id")
    assert (groups.length.cumsum() - found.length == found.offset).all()
    assert groups.length.sum().max() <= 256
    assert len(groups) <= 1.03 * -(-found.length.sum() // 256) + 1
    assert found.doc_id.isna().sum() == 1
    assert pack(token_pieces(frame(spark, rows).limit(0), vocabulary("byte_bpe_50k.json"))).count() == 0


def test_parts_exchange_pieces_while_it_helps(spark):
    """Three pieces hardly fill a sequence here, so many exchanges are needed."""
    lengths = np.random.default_rng(1).integers(250, 420, 600)
    pieces = spark.createDataFrame([(int(n),) for n in lengths], "length long").coalesce(1)
    found = pack(pieces, part_size=20).toPandas()
    assert sorted(found.length) == sorted(lengths) and found.groupby("sequence_id").length.sum().max() <= 1024
    assert found.sequence_id.nunique() <= 220


def test_token_files_give_back_every_id(spark, tmp_path):
    rows = [(i, t, "s") for i, t in enumerate(TRICKY)] + [(99, "long words " * 40_000, "s"), (None, None, None)]
    index = write_token_files(frame(spark, rows), vocabulary("word_bpe_49k.json"), folder=str(tmp_path)).cache()
    plain = CachedTokenizer(vocabulary("word_bpe_49k.json"))
    want = {i: [*plain.whole(t or ""), 2] for i, t, _ in rows}
    start = 0
    for row in index.orderBy("start").collect():
        ids = TokenFile(row["path"]).read(row["place"], row["n_tokens"])
        assert list(ids) == want[row["doc_id"]] and row["start"] == start
        start += row["n_tokens"]
    sums = {r["doc_id"]: r["ids_crc32"] for r in read_checksums(index).collect()}
    assert sums == {i: zlib.crc32(np.array(x, "<u4").tobytes()) for i, x in want.items()}


def test_articles_are_extracted(spark, root):
    pages = spark.read.parquet(os.path.join(root, "pages.parquet"))
    made = [("<html><body><div class='menu'><a href=x>Home</a> <a href=y>News</a></div><article><h1>A &amp; B</h1>"
             "<p>First  part<br>goes <b>o</b>n.<p>Second part.<section class='comments'><p>Nice!</p></section>"
             "</article><footer>&copy; us</footer><script>var a='<p>no</p>'</script></body></html>", "A & B First part goes on. Second part."),
            ("<html><head><meta charset=utf-8><title>T</title><style>p {}</style><body><article><p>No end of head.</article></html>",
             "No end of head."),
            ("<head><title>T</title><main><p>No body either.</main>", "No body either."),
            ("""<article><p>See <a href="x" title="say "hi">this</a> <b class='a>b'>now</b>.</article>""", "See this now."),
            ("<article><p>Deep." + "<i>" * 20_000 + "</u>" * 20_000 + "</article>", "Deep."),
            (None, ""), ("", ""), ("<p", ""), ("<article><p>" + "long text. " * 20_000, ("long text. " * 20_000).strip())]
    rows = pages.select(F.col("page_id").cast("long"), "url", "html").unionByName(spark.createDataFrame(
        [(-1 - i, None, h) for i, (h, _) in enumerate(made)], "page_id long, url string, html string"))
    found = {r["page_id"]: r for r in main_text(rows).collect()}
    for i, (_, text) in enumerate(made):
        assert found[-1 - i]["text"] == text and found[-1 - i]["n_chars"] == len(text)
    for row in pages.limit(50).collect():
        inside = re.search(r"<article>(.*)</article>", row["html"], re.S)[1]
        letters = re.sub(r"<[^>]*>|&[a-z]+;|\W", "", inside)
        assert re.sub(r"\W", "", found[row["page_id"]]["text"]) == letters
