"""Erase reviewers from every table of the lake that holds their data.

Tables are split into parts by a hash of the column that names the reviewer or the row.
Only parts that hold something to erase are written again; all other files stay as they
are.  There are few parts, so tasks write to them directly and whole rows are not shuffled
for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.session import path_join
from tierlake.sources.lake import table_location, write_partitioned

PARTS = 16
MESSAGE_ID = ["topic", "partition", "offset"]
# Each table's row key, whose hash decides the part.
KEYS = {"reviewers": ["user_id"], "reviews": ["user_id"], "tips": ["user_id"],
        "review_vectors": ["review_id"], "feed_messages": MESSAGE_ID}


def personal_table(lake: str, name: str) -> str:
    return table_location(lake, "bronze", name)


def store_personal_tables(tables: dict[str, DataFrame], lake: str, parts: int = PARTS) -> None:
    """Store the tables in parts, ready for erasure."""
    for name, df in tables.items():
        part = F.pmod(F.xxhash64(*KEYS[name]), F.lit(parts)).cast("int")
        write_partitioned(df.withColumn("part", part), personal_table(lake, name), "append", ["part"], gather=False)


def quoted_texts(text: F.Column) -> F.Column:
    """All stretches of a text that lie between two neighbouring double quotes."""
    pieces = F.split(text, '"')
    return F.when(F.size(pieces) > 2, F.slice(pieces, F.lit(2), F.size(pieces) - 2))


def rewrite_parts(spark: SparkSession, path: str, rows: DataFrame) -> tuple[int, int]:
    """Write the parts again in which a row is ``gone`` or ``edited``, without those gone.
    Returns the numbers of rows before and of rows removed."""
    parts = rows.groupBy("part").agg(F.count("*").alias("n"), F.count_if("gone").alias("gone"), F.count_if("edited").alias("edited")).collect()
    touched = [r["part"] for r in parts if r["gone"] or r["edited"]]
    if touched:
        left = rows.filter(F.col("part").isin(touched) & ~F.col("gone")).drop("gone", "edited")
        write_partitioned(left, path, "replace_partitions", ["part"], gather=False)
        for row in parts:
            if row["gone"] == row["n"]:  # no row is left that would replace the part
                left.drop("part").limit(0).write.mode("overwrite").parquet(path_join(path, f"part={row['part']}"))
    return sum(r["n"] for r in parts), sum(r["gone"] for r in parts)


def erase_reviewers(spark: SparkSession, lake: str, user_ids: DataFrame) -> DataFrame:
    """Remove every row that belongs to one of ``user_ids`` (column ``user_id``), and take
    these ids out of the friends lists that stay.

    Returns ``table_name, n_rows`` (before) and ``n_removed``, with the entries of the
    remaining friends lists as a table of their own.  Stored vectors go with their reviews,
    and raw messages if they hold an id in double quotes, readable or not.  A run that was
    cut off can be repeated.
    """
    ids = user_ids.select("user_id").filter("user_id is not null").distinct()
    table = {name: spark.read.parquet(personal_table(lake, name)) for name in KEYS}

    def marked(name: str, gone: DataFrame, key: list[str]) -> DataFrame:
        return (table[name].join(gone.withColumn("gone", F.lit(True)), key, "left")
                           .withColumn("gone", F.coalesce("gone", F.lit(False))).withColumn("edited", F.lit(False)))

    own_reviews = table["reviews"].join(ids, "user_id", "left_semi").select("review_id").distinct()
    quoted = F.explode(F.array_distinct(quoted_texts(F.make_valid_utf8(F.col("value").cast("string"))))).alias("user_id")
    messages = table["feed_messages"].select(*MESSAGE_ID, quoted).join(ids, "user_id", "left_semi").select(*MESSAGE_ID).distinct()

    # Vectors go before the reviews that name them.
    counts = {"review_vectors": rewrite_parts(spark, personal_table(lake, "review_vectors"), marked("review_vectors", own_reviews, ["review_id"])),
              "feed_messages": rewrite_parts(spark, personal_table(lake, "feed_messages"), marked("feed_messages", messages, MESSAGE_ID))}
    for name in ("reviews", "tips"):
        counts[name] = rewrite_parts(spark, personal_table(lake, name), marked(name, ids, ["user_id"]))

    reviewers = marked("reviewers", ids, ["user_id"])
    lost = (reviewers.filter("not gone").select(F.col("user_id").alias("owner"), F.explode("friends").alias("user_id"))
                     .join(ids, "user_id", "left_semi").groupBy("owner").agg(F.collect_set("user_id").alias("lost")))
    reviewers = (reviewers.drop("edited").join(lost.withColumnRenamed("owner", "user_id"), "user_id", "left")
                          .withColumn("edited", F.col("lost").isNotNull()))
    stay = F.filter("friends", lambda x: ~F.coalesce(F.array_contains("lost", x), F.lit(False)))
    entries = reviewers.filter("not gone").agg(
        F.coalesce(F.sum(F.size(F.coalesce("friends", F.array()))), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(F.col("edited"), F.size("friends") - F.size(stay))), F.lit(0)).alias("lost")).first()
    counts["friends"] = entries["n"], entries["lost"]
    edited = reviewers.withColumn("friends", F.when(F.col("edited"), stay).otherwise(F.col("friends"))).drop("lost")
    counts["reviewers"] = rewrite_parts(spark, personal_table(lake, "reviewers"), edited)
    return spark.createDataFrame([(name, *pair) for name, pair in counts.items()], "table_name string, n_rows long, n_removed long")
