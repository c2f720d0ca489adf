"""Conversation repair against an exhaustive search.  All turns are made up for the tests."""

import hashlib
import heapq
import itertools

import numpy as np
import pytest

from tierlake.llm.repair import repair, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, audit string, key int"


def exhaustive(turns):
    """Repairs in order of cost, then edits: the first complete one is the answer."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, i, roles = heapq.heappop(queue)
        body = roles.removeprefix("s")
        if i == len(turns) and body == "ua" * (len(body) // 2) and (body or not roles):
            return cost, audit
        body_ok = lambda r: r in ("s", "") or (b := r.removeprefix("s")) == ("ua" * len(b))[:len(b)]
        options = [("I", 3, 0, r) for r in "ua"]
        if i < len(turns):
            options.append(("D", 4, 1, ""))
            late = 3 if turns[i].isupper() else 0
            if turns[i] != "-":
                options += [("K", late, 1, turns[i].lower())] + [("R", late + 3, 1, r) for r in "ua"]
        for edit, more, used, role in options:
            if body_ok(roles + role):
                heapq.heappush(queue, (cost + more, audit + edit, i + used, roles + role))


@pytest.mark.parametrize("piece", [1, 2, 48])
def test_repairs_are_cheapest_and_least(piece):
    short = ["".join(t) for n in range(4) for t in itertools.product("suaUAx-", repeat=n)]
    rng = np.random.default_rng(2)
    long = ["".join(rng.choice(list("suaUAxS-"), 6)) for _ in range(60)]
    for turns in short + long:
        assert repair(turns, piece) == exhaustive(turns)


def test_long_conversations_are_searched_in_pieces():
    turns = "".join(np.random.default_rng(3).choice(list("ua-uaUA"), 3000))
    whole = repair(turns)
    assert whole == repair(turns, piece=100)
    assert repair("ua" * 50_000) == (0, "K" * 100_000)


def test_conversations(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello"), (1, 3, "assistant", "Hello"),
            (2, None, "user", "A?"), (2, 5, "user", " \n"), (3, 1, None, None), (None, 1, "user", "Who?"), (None, 2, "assistant", "é 😀! "),
            (4, 7, "user", "x" * 100_000 + ".")]
    frame = spark.createDataFrame([(*r, "x", 7) for r in rows], TURNS)
    found = {r["conv_id"]: tuple(r[1:]) for r in repair_conversations(frame).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (1, 0, 1, 1, 1, 7, "KKKD", sha("system:Be brief.", "user:Hi.", "assistant:Hello")),
        2: (0, 1, 0, 0, 1, 7, "KDI", sha("user:A?", "assistant:")),
        3: (0, 1, 0, 0, 0, 4, "D", sha("")),
        4: (0, 0, 0, 0, 0, 3, "KI", sha("user:" + "x" * 100_000 + ".", "assistant:")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Who?", "assistant:é 😀! "))}
    assert repair_conversations(frame.limit(0)).count() == 0
