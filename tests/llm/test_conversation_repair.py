"""Conversation repair, against a search over all edits; the chat turns are made up for the tests."""

import hashlib
import heapq
import random

from citeloom.llm import conversation_repair as repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
TURNS = "conv_id bigint, turn bigint, role string, text string, edit int, planned string"  # the last two clash with names used inside


def plain_edits(signs):
    """Cheapest edits, then first in the alphabet, by trying all of them in order of cost."""
    waiting, done = [(0, "", 0, "")], {}
    while waiting:
        cost, audit, at, state = heapq.heappop(waiting)
        if (at, state) in done:
            continue
        done[at, state] = cost, audit
        for role in FOLLOWS[state]:
            if role in "ua":
                heapq.heappush(waiting, (cost + 2, audit + "I", at, role))
        if at < len(signs):
            sign = signs[at]
            short = sign in "SUA+"
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, state))
            if sign != "x":
                for role in FOLLOWS[state]:
                    if role == sign.lower():
                        heapq.heappush(waiting, (cost + short, audit + "K", at + 1, role))
                    elif role in "ua":
                        heapq.heappush(waiting, (cost + 2 + short, audit + "R", at + 1, role))
    return min(done[len(signs), state] for state in ("", "a") if (len(signs), state) in done)


def test_edits_equal_the_plain_search():
    choose = random.Random(5)
    words = {"".join(choose.choice("suaSUA-+x") for _ in range(choose.randrange(9))) for _ in range(3000)}
    rests = repair.SharedRests()
    for word in sorted(words, key=lambda w: w[::-1]):
        assert rests.plan(word) == plain_edits(word), word


def test_rests_are_worked_out_once(monkeypatch):
    made = []
    monkeypatch.setattr(repair, "node", lambda sign, rest, node=repair.node: made.append(sign) or node(sign, rest))
    rests = repair.SharedRests()
    for word in ["aua", "uaua", "xuaua", "sua"]:
        rests.plan(word)
    assert len(made) == 3 + 1 + 1 + 1


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "user", "Hi!"), (1, 4, "assistant", "Hello"),
        (2, 0, "assistant", "Yes."), (2, 1, "user", " \t"),
        (3, None, None, "Who?"), (3, 7, "assistant", "Me."),
        (4, 0, "user", None), (None, 5, "user", "One. "), (None, 5, "user", "Alone?"),
    ]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)
    report, repaired = repair.repair_conversations(turns)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in report.collect()}
    assert found == {
        1: (1, 0, 1, 1, 1, 4, "KKDK"), 2: (0, 1, 0, 0, 0, 5, "IKD"), 3: (0, 0, 0, 0, 1, 2, "RK"),
        4: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 1, 2, "KR"),
    }
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
        assert r.sha256 == hashlib.sha256("\n".join(texts[r.conv_id]).encode()).hexdigest()
    assert texts == {
        1: ["system:Be kind.", "user:Hi!", "assistant:Hello"], 2: ["user:", "assistant:Yes."], 3: ["user:Who?", "assistant:Me."],
        None: ["user:Alone?", "assistant:One. "],
    }


def test_long_and_empty_conversations(spark):
    turns = spark.range(5000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('No ', id, '.') text")
    report, repaired = repair.repair_conversations(turns)
    row = report.first()
    assert (row.cost, row.audit) == (0, "K" * 5000) and repaired.count() == 5000
    report, repaired = repair.repair_conversations(turns.limit(0))
    assert report.count() == repaired.count() == 0
