"""Find personal data by weak supervision.

Plain patterns find the certain kinds.  Looser candidates are judged by several
labelers that each look at one thing: the exact form, a list of known openings,
the words before.  Expectation-maximisation over the counts of their vote
patterns estimates how reliable each labeler is, and the resulting
probabilities train a logistic classifier over span features that decides which
candidates count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.common import stored
from tierlake.llm.spans import CONTEXT, Rule, add_matches, located, summarised

DIGITS = "0123456789"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def card_number(value: Column) -> Column:
    return F.length(digits(value)).between(12, 19) & F.call_function("luhn_check", digits(value))


BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
BASE_KINDS = ("email", "ip", "card", "phone")
BASE_RULES = (
    Rule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", signs="@"),
    Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), "."),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", card_number, DIGITS),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(digits(v)).between(9, 15), "+"),
)
# Candidates that only their surroundings can confirm: telephone numbers without
# a country code, nine-digit identity numbers, bank account numbers, and numbers as
# long as a card's that fail its check digit, as mistyped ones do.
LOOSE_RULES = (
    Rule("local_phone", r"(?<![0-9+(.-])(?<!\+[0-9]{1,3}[\x20-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])", signs=DIGITS),
    Rule("identity", r"(?<![0-9.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9.-])", signs="-"),
    Rule("account", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?![A-Za-z0-9])", signs=DIGITS),
    Rule("miskeyed_card", r"(?<![0-9+])[0-9](?:[\x20-]?[0-9])++",
         lambda v: F.length(digits(v)).between(12, 19) & ~card_number(v), DIGITS),
)

# Words that introduce personal data, and words that introduce other numbers.
PERSONAL_CUES = ["phone", "tel", "call", "mobile", "contact", "ssn", "social security", "identity", "passport",
                 "account", "iban", "bank", "card", "visa", "telefon", "konto", "karte", "cuenta", "tarjeta",
                 "compte", "carte"]
OTHER_CUES = ["version", "license", "isbn", "issn", "order", "invoice", "page", "figure", "table", "part no"]
# Country codes that open bank account numbers.
ACCOUNT_COUNTRIES = ["AT", "BE", "CH", "CZ", "DE", "DK", "ES", "FI", "FR", "GB", "IE", "IT", "LU", "NL", "NO", "PL",
                     "PT", "SE"]
# How cards are written, and the leading digits that card networks issue.
CARD_FORM = r"^(?:[0-9]{15,16}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5})$"
CARD_NETWORKS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
LABELERS = ("form", "opening", "context")
BELIEF = 20.0  # imagined spans behind the first belief about each labeler


def votes(span: DataFrame) -> DataFrame:
    """Add each labeler's vote: 1 personal, -1 not, 0 no opinion."""
    value, kind, before = F.col("value"), F.col("kind"), F.lower("before")
    number = digits(value)
    form = (F.when(kind == "local_phone", F.when(value.rlike(r"^\(?[2-9][0-9]{2}\)?.{1,2}[2-9]"), 1).otherwise(-1))
             .when(kind == "identity", F.when(number.rlike(r"^(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)"), 1).otherwise(-1))
             .when(kind == "miskeyed_card", F.when(value.rlike(CARD_FORM), 1).otherwise(-1))
             .otherwise(F.when(F.length(F.regexp_replace(value, " ", "")).between(15, 34), 1).otherwise(-1)))
    opening = (F.when(kind == "account", F.when(F.left(value, F.lit(2)).isin(ACCOUNT_COUNTRIES), 1).otherwise(-1))
                .when(kind == "miskeyed_card", F.when(number.rlike(CARD_NETWORKS), 1).otherwise(-1))
                .when(value.startswith("("), 1).otherwise(0))

    def holds(cues: Sequence[str]) -> Column:
        return before.rlike(r"(?:^|[^\p{L}])(?:" + "|".join(cues) + r")[^\p{L}]")

    context = F.when(holds(PERSONAL_CUES), 1).when(holds(OTHER_CUES), -1).otherwise(0)
    return span.withColumns({"form": form, "opening": opening, "context": context})


def reliabilities(counts: dict[tuple[int, ...], int], steps: int = 50) -> dict[tuple[int, ...], float]:
    """Chance that a span with given votes is personal, by expectation-maximisation.

    A labeler has one distribution of votes over personal spans and one over
    others.  Both start from the belief that it is right in four of five cases,
    which also counts as ``BELIEF`` imagined spans, so a few candidates cannot
    overturn it.  Either side is held to be equally likely before the votes: with
    no labels, a learned share would drift to whichever side is larger.
    """
    belief = {True: {1: .6, 0: .25, -1: .15}, False: {1: .15, 0: .25, -1: .6}}
    given = [dict(belief) for _ in LABELERS]
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(steps):
        for vote in counts:
            yes = math.prod(g[True][v] for g, v in zip(given, vote))
            no = math.prod(g[False][v] for g, v in zip(given, vote))
            chance[vote] = yes / (yes + no)
        for at, g in enumerate(given):
            for side in (True, False):
                weight = {v: BELIEF * belief[side][v] + sum(n * (chance[k] if side else 1 - chance[k])
                                                        for k, n in counts.items() if k[at] == v) for v in (-1, 0, 1)}
                g[side] = {v: w / sum(weight.values()) for v, w in weight.items()}
    return chance


def features(kind: str, vote: tuple[int, ...]) -> list[float]:
    return [1.0, *(float(kind == r.kind) for r in LOOSE_RULES), *(float(v == s) for v in vote for s in (1, -1))]


def fit_classifier(counts: dict[tuple[str, tuple[int, ...]], int], steps: int = 400) -> list[float]:
    """Weights of a logistic model of the estimated chances over span features."""
    by_vote: dict[tuple[int, ...], int] = {}
    for (_, vote), n in counts.items():
        by_vote[vote] = by_vote.get(vote, 0) + n
    chance, total = reliabilities(by_vote), sum(counts.values())
    rows = [(features(kind, vote), n / total, chance[vote]) for (kind, vote), n in counts.items()]
    weights = [0.0] * len(features("", (0,) * len(LABELERS)))
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for x, n, p in rows:
            miss = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - p
            slope = [s + n * miss * v for s, v in zip(slope, x)]
        weights = [w - s for w, s in zip(weights, slope)]
    return weights


def confirmed(candidates: DataFrame, least: float = 0.8) -> DataFrame:
    """The loose candidates that the trained classifier finds personal.

    Training needs only the number of candidates of each kind and vote pattern,
    at most 108 rows, whatever the size of the corpus.
    """
    judged = votes(candidates)
    counts = {(r["kind"], tuple(r[n] for n in LABELERS)): r["count"]
              for r in judged.groupBy("kind", *LABELERS).count().collect()}
    if not counts:
        return candidates
    weights = fit_classifier(counts)
    score, rest = F.lit(weights[0]), iter(weights[1:])
    for rule in LOOSE_RULES:
        score = score + F.when(F.col("kind") == rule.kind, next(rest)).otherwise(0.0)
    for name in LABELERS:
        for vote in (1, -1):
            score = score + F.when(F.col(name) == vote, next(rest)).otherwise(0.0)
    return judged.filter(score > math.log(least / (1 - least))).select(*candidates.columns)


def find_personal_data(docs: DataFrame, text: str = "text", context: int = CONTEXT) -> tuple[DataFrame, DataFrame]:
    """Personal spans of every document.

    Returns ``doc, row_no``, where ``doc`` holds a document's columns but the text,
    whatever their names, and one row per span with that number.  The context
    labeler sees ``context`` characters before a candidate.  Null and empty texts
    have no spans; repeated rows are searched one by one.
    """
    rules = [*BASE_RULES, *LOOSE_RULES]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("doc"),
                       F.monotonically_increasing_id().alias("row_no"), F.col(text).alias("text"))
    scanned = stored(add_matches(rows, rules, context=context), "personal-matches")
    found = located(scanned.filter(F.size("matches") > 0), "row_no", rules)
    certain = F.col("kind").isin(list(BASE_KINDS))
    spans = found.filter(certain).unionByName(confirmed(found.filter(~certain)))
    return scanned.drop("matches"), spans


def personal_summary(docs: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The documents with row numbers, and span lists and counts by row number."""
    rows, spans = find_personal_data(docs, text)
    return rows, summarised(spans, "row_no", BASE_KINDS)
