"""Cheapest repair of damaged conversations by iterative-deepening A*.

A repaired conversation may open with one system turn and then alternates between
user and assistant, ending with the assistant; it may also be empty.  Edits are
written by their initials: D deletes a turn (4), I inserts an empty one (3), K keeps
it (0), R gives it the role that fits (3).  Blank and repeated turns must go, and a
truncated one that stays adds 3.  Of equally cheap repairs, the ASCII-least one counts.

The search tries edits in ASCII order under a growing cost bound.  What a failed search
proves about the cost from a state on is kept, so no state is tried twice in vain.
Long conversations are searched in pieces: from the last piece backwards, each gives the
cost from every state in which it may start, and the next search counts with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.common import hash_runs, stored

PIECE = 48  # turns searched at once

# What may follow: nothing yet (0), the system turn (1), a user turn (2), an
# assistant turn (3).
KEEP = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
FITTING = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
END = (0, inf, inf, 0)
DUE = "-"  # marks a turn that must be deleted


def edits(turn: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits in ASCII order: initial, cost, turns used and following state.  A turn is
    its role's initial, in upper case if truncated; the end of all turns is empty."""
    if turn:
        yield "D", 4, 1, state
    yield "I", 3, 0, FITTING[state][1]
    if turn and turn != DUE:
        truncated = 3 if turn.isupper() else 0
        if turn.lower() in KEEP[state]:
            yield "K", truncated, 1, KEEP[state][turn.lower()]
        yield "R", truncated + 3, 1, FITTING[state][1]


def search(turns: str, start: int, after: tuple, last: bool) -> tuple[float, str, int]:
    """Cost, edits and final state of the best repair of ``turns`` from a state on.

    ``after`` is the cost that each final state still entails.  Turns are inserted only
    before others, or at the very end.
    """
    n, path, final = len(turns), [], start
    least = [[min(after)] * 4 for _ in range(n + 1)]  # proven lower bounds of the cost to go
    for i in reversed(range(n)):
        due = 4 if turns[i] == DUE else 3 if turns[i].isupper() else 0
        least[i] = [least[i + 1][0] + due] * 4

    def reach(i: int, state: int, budget: float) -> bool:
        nonlocal final
        if i == n and after[state] <= budget:
            final = state
            return True
        bound = after[state] if i == n else inf
        for edit, cost, used, following in edits(turns[i:i + 1], state) if i < n or last else ():
            if cost + least[i + used][following] <= budget:
                path.append(edit)
                if reach(i + used, following, budget - cost):
                    return True
                path.pop()
            bound = min(bound, cost + least[i + used][following])
        least[i][state] = max(bound, least[i][state])
        return False

    while not reach(0, start, least[0][start]):
        pass
    return least[0][start], "".join(path), final


def repair(turns: str, piece: int = PIECE) -> tuple[int, str]:
    """Cost and edits of the best repair of a whole conversation."""
    starts = list(range(0, len(turns), piece)) or [0]
    after, found = END, []
    for at in reversed(starts):
        found.append([search(turns[at:at + piece], s, after, at == starts[-1]) for s in (range(4) if at else (0,))])
        after = tuple(cost for cost, _, _ in found[-1])
    state, audit = 0, []
    for options in reversed(found):
        _, part, state = options[state]
        audit.append(part)
    return int(after[0]), "".join(audit)


def repairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repair each conversation of a sorted partition; only its turns' codes are held."""
    key, codes = None, []
    for frame in frames:
        done = []
        for own, code in zip(frame["key"], frame["code"]):
            if own != key and codes:
                done.append((key, *repair("".join(codes))))
                codes = []
            key = own
            codes.append(code)
        yield pd.DataFrame(done, columns=["key", "cost", "audit"])
    if codes:
        yield pd.DataFrame([(key, *repair("".join(codes)))], columns=["key", "cost", "audit"])


def edited(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply edits to turns in order.  A conversation's first row holds its edits; each
    later one is a turn.  Yields one row for each turn that is left."""
    key, audit, at, state = None, "", 0, 0
    for frame in frames:
        done = []

        def insert() -> None:
            nonlocal at, state
            while audit[at:at + 1] == "I":
                role, state = FITTING[state]
                done.append((key, role, ""))
                at += 1

        for own, plan, role, text in zip(frame["key"], frame["audit"], frame["role"], frame["text"]):
            if plan is not None:
                key, audit, at, state = own, plan, 0, 0
            else:
                edit, at = audit[at], at + 1
                if edit == "K":
                    state = KEEP[state][role[0]]
                elif edit == "R":
                    role, state = FITTING[state]
                if edit != "D":
                    done.append((key, role, text))
            insert()
        yield pd.DataFrame(done, columns=["key", "role", "text"])


def turn_rows(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with names of our own, nulls replaced, and a hash that breaks ties."""
    body, who = F.coalesce(F.col(text), F.lit(" ")), F.coalesce(F.col(role), F.lit(" "))
    return turns.select(F.coalesce(F.concat(F.lit("="), F.col(conv_id).cast("string")), F.lit("")).alias("key"),
                        F.col(turn).alias("turn"), who.alias("role"), body.alias("text"),
                        F.md5(F.concat_ws(":", F.length(who), who, body)).alias("same"))


ORDER = ["turn", "role", "same"]  # a missing turn number comes first


def conversation_faults(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per conversation the counts of its faults, and per turn its code for the search."""
    inside = Window.partitionBy("key").orderBy(*ORDER)
    alike = Window.partitionBy("key", "role", "same").orderBy(*ORDER)
    final = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    first = lambda c: F.left(c, F.lit(1))
    pair = F.concat(first(F.lag("role").over(inside)), first("role"))
    flags = (rows.select("key", "turn", "role", "same", final.alias("final"))
                 .withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
                 .withColumn("gap", F.greatest(F.col("turn") - F.lag("turn").over(inside) - 1, F.lit(0)))
                 .withColumn("seen", F.row_number().over(alike) > 1)
                 .withColumn("fault", F.when(F.col("final") == "", "blank").when(F.col("seen"), "duplicate")
                                       .when(~F.col("final").isin(".", "!", "?"), "truncated")))
    known = F.when(first("role").isin("s", "u", "a"), first("role")).otherwise("x")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), DUE)
             .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    counts = flags.groupBy("key").agg(
        F.coalesce(F.sum("gap"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"))
    return counts, flags.select("key", code.alias("code"), "turn", "role", "same")


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """``key, role, text`` of what is left after the planned edits, in order within
    each partition."""
    none = F.lit(None)
    plan = plans.select("key", none.cast("long").alias("turn"), none.cast("string").alias("role"),
                        none.cast("string").alias("text"), none.cast("string").alias("same"), "audit")
    both = rows.withColumn("turn", F.col("turn").cast("long")).withColumn("audit", none.cast("string")).unionByName(plan)
    return (both.repartition("key").sortWithinPartitions("key", F.col("audit").isNull(), *ORDER)
                .select("key", "audit", "role", "text").mapInPandas(edited, "key string, role string, text string"))


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """Faults and best repair of every conversation.

    Returns ``conv_id, gaps`` (missing turn numbers), ``blank, duplicate, truncated,
    illegal`` (neighbours whose roles may not follow each other), ``cost, audit`` (the
    edits) and ``repaired_sha256`` of the repaired ``role:text`` lines.  Turns are taken
    by number, null first, then by role and text; a missing role or text is one space.
    Turns without a conversation id form one conversation.
    """
    rows = turn_rows(turns, conv_id, turn, role, text)
    counts, codes = conversation_faults(rows)
    plans = codes.repartition("key").sortWithinPartitions("key", *ORDER).select("key", "code").mapInPandas(
        repairs, "key string, cost long, audit string")
    plans = stored(plans, "conversation-repairs")
    lines = repaired_turns(rows, plans).select("key", F.concat_ws(":", "role", "text").alias("value"))
    digests = lines.mapInPandas(lambda frames: hash_runs(frames, "\n"), "key string, sha256 string")
    own = F.when(F.col("key") != "", F.substring("key", 2, 2**31 - 1)).cast(turns.schema[conv_id].dataType)
    return (counts.join(plans, "key").join(digests, "key", "left")
                  .select(own.alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                          F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
