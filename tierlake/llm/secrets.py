"""Scan every version of every text for secrets, each only once.

A ledger keeps where secrets were found in each blob (a text named by its
SHA-256) under each rule version, never the secrets themselves.  A new run scans
only the blob and rule pairs that the ledger lacks, and findings are joined back
to every document that holds the blob.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.common import stored
from tierlake.llm.spans import PLACE, Rule, add_matches, located, summarised
from tierlake.session import path_join
from tierlake.sources.lake import path_exists

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
BASE_KINDS = ("assign", "access", "hex")
# A private key: its start line and, if key material follows, all up to its end line.
# Without an end line these are its long lines and a shorter last one.  Quotes, marks
# and written-out line ends may stand between lines, and headers before the first.
BETWEEN = r"(?:\\++[nrt]?+|[^A-Za-z0-9+/=\\-])"
HEADERS = rf"(?:{BETWEEN}|[A-Za-z][A-Za-z0-9-]*+:\x20?[^\s\\]*+)*+"
TO_END = r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
LAST_LINE = rf"""{BETWEEN}++(?:(?:[A-Za-z0-9+/]{{4}}){{0,7}}[A-Za-z0-9+/]{{2}}[A-Za-z0-9+/=]{{2}}(?=[\r\n\\"']|\z)|[A-Za-z0-9+/=]++\z)"""
KEY_LINES = rf"{HEADERS}[A-Za-z0-9+/=]++(?:{BETWEEN}++[A-Za-z0-9+/=]{{32,}}+)*+(?:{LAST_LINE})?"
PRIVATE_KEY = (r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
               rf"(?:(?={HEADERS}[A-Za-z0-9+/]{{16}})(?:{TO_END}|{KEY_LINES}))?")
RULES = (
    Rule("assign", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 8, ":="),
    Rule("access", r"AKIA[A-Z0-9]{12,}", signs="A"),
    Rule("hex", r"[0-9a-f]{32,}"),
    # Signed web tokens and private keys.
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", signs="."),
    Rule("private_key", PRIVATE_KEY, signs="-", version=2),
)
MASK = "REDACTED"


def blob_id(text: str) -> Column:
    """Content address of a text; a null text is an empty one."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


class Ledger:
    """Scan results by blob and rule version, in a folder that all runs share.

    Each run writes a part of its own, so runs may overlap.  Two that scan the
    same blob at once both store it; readers count it once.
    """

    COLUMNS = f"blob string, rules array<string>, matches array<struct<{PLACE}>>, run string"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.path = spark, path_join(root, "places")

    def scans(self) -> DataFrame | None:
        """What all finished runs stored, or None before the first."""
        return self.spark.read.schema(self.COLUMNS).parquet(self.path) if path_exists(self.spark, self.path) else None

    def findings(self, rules: Sequence[Rule]) -> DataFrame:
        """``blob, matches``: the places of each rule's matches, once for each blob."""
        one = F.explode(F.array_intersect("rules", F.array(*[F.lit(r.name) for r in rules])))
        return (self.scans().filter(F.size("matches") > 0).select("blob", one.alias("name"), "matches")
                    .withColumn("matches", F.filter("matches", lambda m: m["rule"] == F.col("name")))
                    .filter(F.size("matches") > 0).dropDuplicates(["blob", "name"]).drop("name"))

    def update(self, docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
        """Scan the blobs of ``docs`` that a rule has not seen and return the
        ledger's findings of these rules."""
        wanted = F.array(*[F.lit(r.name) for r in rules])
        blobs = (docs.select(blob_id(text).alias("blob"), F.col(text).alias("text"))
                     .filter(F.col("text") != "").groupBy("blob").agg(F.first("text").alias("text")))
        known = self.scans()
        if known is None:
            todo = blobs.withColumn("rules", wanted)
        else:
            seen = known.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
            unseen = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
            todo = blobs.join(seen, "blob", "left").withColumn("rules", unseen).drop("seen").filter(F.size("rules") > 0)
        places = F.transform("matches", lambda m: m.dropFields("before", "value"))
        scanned = add_matches(todo, rules, wanted=F.col("rules")).select("blob", "rules", places.alias("matches"))
        scanned.write.parquet(path_join(self.path, f"run={uuid.uuid4().hex}"))
        return self.findings(rules)


def find_secrets(docs: DataFrame, ledger: Ledger, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Spans of all secrets in the blobs of the ledger, brought up to date with
    ``docs``: ``blob, rule, kind, rank, start, end``."""
    return located(ledger.update(docs, rules, text), "blob", rules)


def secret_summary(docs: DataFrame, ledger: Ledger, base: Sequence[str] = BASE_KINDS) -> DataFrame:
    """One row for each blob with secrets: its span lists and counts."""
    return stored(summarised(find_secrets(docs, ledger), "blob", base), "secret-findings")


def masked(text: Column, rule: Rule) -> Column:
    """The text with each accepted match of the rule replaced by ``REDACTED``."""
    def cover(gap: Column, hit: Column) -> Column:
        return F.concat(gap, F.when(hit.isNull(), "").when(rule.accept(hit), MASK).otherwise(hit))

    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    return F.array_join(F.zip_with(F.split(text, rule.pattern, -1), hits, cover), "")


def mask_secrets(docs: DataFrame, ledger: Ledger, text: str = "text") -> DataFrame:
    """The documents with all secrets masked; columns and rows stay as they are.

    Only documents whose blob has findings are rewritten, rule by rule.  The mask
    is made of characters that a longer secret around it may hold, so that such
    a secret still matches; private keys come first, as a mask would break their lines.
    """
    blobs = secret_summary(docs, ledger).select("blob", F.lit(True).alias("found"))
    rows = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), blob_id(text).alias("blob"))
                .join(blobs, "blob", "left").withColumn("clean", F.col(f"doc.{text}")))
    for rule in sorted(RULES, key=lambda r: (r.kind != "private_key", r.kind == "assign")):
        rows = rows.withColumn("clean", F.when(F.col("found"), masked(F.col("clean"), rule)).otherwise(F.col("clean")))
    return rows.select(F.col("doc").withField(text, F.col("clean")).alias("doc")).select("doc.*")
