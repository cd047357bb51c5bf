"""Repairs of conversations, compared with trying every sequence of edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from quotaline.llm import conversation_repair, role_parser

LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest_by_trying_all(turns):
    """``turns``: (initial, flawed, unusable). Tries every edit of every turn with up to two insertions in each gap."""
    best = None
    gaps = ["", "u", "a", "ua", "au"]
    choices = [
        [("D", 4, "")] + ([] if gone else [("K", 3 * bad, r)] + [("R", 3 + 3 * bad, x) for x in "ua"]) for r, bad, gone in turns
    ]
    for edits in itertools.product(*choices):
        for added in itertools.product(gaps, repeat=len(turns) + 1):
            cost = sum(c for _, c, _ in edits) + 3 * len("".join(added))
            if best and cost > best[0]:
                continue
            roles = added[0] + "".join(e[2] + a for e, a in zip(edits, added[1:]))
            if LEGAL.fullmatch(roles):
                found = cost, "I" * len(added[0]) + "".join(e[0] + "I" * len(a) for e, a in zip(edits, added[1:]))
                best = min(best or found, found)
    return best


def test_edits_are_the_cheapest_and_first_in_order():
    rng, repair = random.Random(2), role_parser.RoleRepair()
    for k in range(150):
        turns = [(rng.choice("suuaat "), rng.random() < 0.25, rng.random() < 0.2) for _ in range(k % 5)]
        stacks = repair.start()
        for turn in turns:
            stacks = repair.read(stacks, *turn)
        assert repair.best(stacks) == cheapest_by_trying_all(turns), turns


ROWS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 4, "user", "Hi."), (1, 5, "assistant", "cut of"), (1, 5, "assistant", "cut of"),
    (2, None, "system", "Be kind."), (2, 0, "assistant", "Hello! \n"), (2, 1, "tool", None), (2, 2, None, "So."),
    (3, 7, "user", " \t"), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me\nhere."),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_faults_edits_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*r, 5, "x") for r in ROWS], SCHEMA + ", plan int, `a.b` string")
    plans = conversation_repair.plan_repairs(turns)
    got = {r[0]: tuple(r)[1:] for r in plans.collect()}
    assert got[3] == (0, 1, 0, 0, 0, 4, "D") and got[None] == (0, 0, 0, 0, 0, 0, "KK")
    # Turns 2 and 3 are missing; the second "Hi." and the second "cut of" are repeats.
    assert got[1][:5] == (2, 0, 2, 1, 1) and got[1][5:] == cheapest_by_trying_all(
        [("u", 0, 0), ("a", 0, 0), ("u", 0, 1), ("a", 1, 0), ("a", 0, 1)]
    )
    assert got[2][:5] == (0, 1, 0, 0, 3) and got[2][5:] == cheapest_by_trying_all([("s", 0, 0), ("a", 0, 0), ("t", 0, 1), ("?", 0, 0)])
    repaired = conversation_repair.repaired_turns(turns, plans).collect()
    digests = {r[0]: r for r in conversation_repair.repair_digests(turns, plans).collect()}
    assert digests.keys() == got.keys()
    for conv in got:
        rows = sorted((r for r in repaired if r.conv_id == conv), key=lambda r: r.place)
        assert LEGAL.fullmatch("".join(r.role[0] for r in rows))
        assert "".join(r.edit for r in rows) == got[conv][-1].replace("D", "")
        text = "\n".join(f"{r.role}:{r.text}" for r in rows)
        assert digests[conv].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert tuple(digests[conv])[1:-1] == got[conv]


def test_long_conversation_and_empty_table(spark):
    turns = spark.createDataFrame([(1, n, "user" if n % 2 else "assistant", f"{n}.") for n in range(20_001)], SCHEMA)
    plan = conversation_repair.plan_repairs(turns).first()
    assert (plan.cost, plan.audit) == (3, "I" + "K" * 20_001)
    none = conversation_repair.plan_repairs(turns.limit(0))
    assert none.count() == 0 and conversation_repair.repair_digests(turns.limit(0), none).count() == 0
    assert conversation_repair.repaired_turns(turns.limit(0), none).columns == ["conv_id", "place", "edit", "role", "text"]
