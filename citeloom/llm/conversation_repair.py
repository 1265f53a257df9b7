"""Repair of conversation structure: the cheapest edits that make the turns alternate.

A well-formed conversation is empty or goes ``system? (user assistant)+``.  Each
turn becomes one sign that tells its role and fault, each conversation a word of
such signs.  What the rest of a conversation costs depends only on the signs that
are left and on the role that came last.  So conversations that end alike share
the nodes of one automaton, built from the end: a node stands for a distinct rest,
and for each state of the grammar it knows its cost and its best first edit.

Sorted by their reversed words, conversations that share a rest come one after the
other.  A task therefore needs only the nodes of its current word, and works out
each node once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeloom.llm.tables import mapped_rows, stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
ROLES = {"u": "user", "a": "assistant"}  # roles that a turn may be given

# What may follow each state of the grammar; a state is the role that came last.
START, FOLLOWS = "", {"": "su", "s": "u", "u": "a", "a": "u"}
STATES = list(FOLLOWS)
WELL_FORMED_PAIRS = ["su", "ua", "au"]

# Signs: the role's initial, upper case if the text is cut short; others can't stay as they are.
OTHER, OTHER_TRUNCATED, UNUSABLE = "-", "+", "x"

_PREFIX = 32

Costs = tuple[int, ...]
# At the end only inserted turns can follow, until the grammar allows an end.
END: tuple[Costs, str] = ((0, 2 * COSTS[INSERT], COSTS[INSERT], 0), ".II.")


def _inserted(state: str) -> str:
    """The role of a turn inserted after ``state``."""
    return FOLLOWS[state][-1]


@cache
def node(sign: str, rest: Costs) -> tuple[Costs, str]:
    """(cost, first edit) for each state of the grammar, before a turn and a rest of known cost."""
    low, truncated = sign.lower(), TRUNCATED_COST * (sign.isupper() or sign == OTHER_TRUNCATED)
    options: list[dict[str, int]] = []
    for k, state in enumerate(STATES):
        found = {DELETE: COSTS[DELETE] + rest[k]}
        if sign != UNUSABLE:
            for role in FOLLOWS[state]:
                edit = KEEP if role == low else REROLE
                if edit == KEEP or role in ROLES:
                    found[edit] = COSTS[edit] + truncated + rest[STATES.index(role)]
        options.append(found)
    costs = [min(found.values()) for found in options]
    after = [STATES.index(_inserted(state)) for state in STATES]
    for _ in STATES:
        costs = [min(cost, COSTS[INSERT] + costs[k]) for cost, k in zip(costs, after)]
    edits = []
    for found, cost, k in zip(options, costs, after):
        found[INSERT] = COSTS[INSERT] + costs[k]
        edits.append(min(edit for edit, value in found.items() if value == cost))
    return tuple(costs), "".join(edits)


class SharedRests:
    """The automaton's nodes along the current word, from its end."""

    def __init__(self) -> None:
        self.word = ""
        self.nodes = [(0, *END)]  # (cost that all states share, further cost by state, edit by state)

    def plan(self, word: str) -> tuple[int, str]:
        """Cost and edits of a word of signs; what it shares with the last word's end is not worked out again."""
        turned = word[::-1]
        same = 0
        for x, y in zip(turned, self.word):
            if x != y:
                break
            same += 1
        del self.nodes[same + 1:]
        for sign in turned[same:]:
            shared, rest, _ = self.nodes[-1]
            costs, edits = node(sign, rest)
            least = min(costs)
            self.nodes.append((shared + least, tuple(cost - least for cost in costs), edits))
        self.word = turned
        at, state, audit = len(word), START, []
        cost = self.nodes[at][0] + self.nodes[at][1][0]
        while (edit := self.nodes[at][2][STATES.index(state)]) != ".":
            audit.append(edit)
            if edit == INSERT:
                state = _inserted(state)
                continue
            if edit != DELETE:
                state = _role_after(edit, word[len(word) - at].lower(), state)
            at -= 1
        return cost, "".join(audit)


def _role_after(edit: str, initial: str, state: str) -> str:
    """The role's initial that a kept or re-roled turn has."""
    return initial if edit == KEEP else next(role for role in FOLLOWS[state] if role in ROLES)


def _ordered(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns with what their order in a conversation goes by."""
    text = lambda name: F.coalesce(F.col(name), F.lit(" "))
    read = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("bigint").alias("turn"), text(role_col).alias("role"), text(text_col).alias("text")
    )
    return read.withColumns({"head": F.left("text", F.lit(_PREFIX)), "digest": F.md5("text")})


ORDER = ["turn", "role", "head", "digest"]


def conversation_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, signs, n_turns, gaps, blank, duplicate, truncated, illegal) of ordered turns.

    Only digests of the texts are shuffled.  A conversation's turns stream through
    one task, which keeps one sign for each.
    """
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    initial = F.substring("role", 1, 1)
    narrow = turns.select(
        "conv_id", *ORDER, initial.alias("initial"), (last == "").alias("blank"), (~last.isin(*".!?")).alias("truncated"),
    ).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    signed = narrow.withColumn("repeated", F.row_number().over(copies) > 1).sortWithinPartitions("conv_id", *ORDER)
    signed = signed.select("conv_id", "turn", "initial", "blank", "repeated", "truncated")
    fields = "signs string, n_turns bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint"
    schema = f"conv_id {signed.schema['conv_id'].dataType.simpleString()}, {fields}"

    def faults(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, signs = None, None
        for conv, turn, role, blank, repeated, truncated in rows:
            if signs is None or conv != current:
                if signs is not None:
                    yield current, "".join(signs), len(signs), (last_turn - first_turn + 1 - distinct if distinct else 0), *counts
                current, signs, counts, before = conv, [], [0, 0, 0, 0], None
                first_turn = last_turn = None
                distinct = 0
            if turn is not None and turn != last_turn:
                first_turn = turn if first_turn is None else first_turn
                last_turn, distinct = turn, distinct + 1
            counts[3] += before is not None and before + role not in WELL_FORMED_PAIRS
            before = role
            if blank or repeated:
                counts[0 if blank else 1] += 1
                signs.append(UNUSABLE)
            else:
                counts[2] += truncated
                known = role in ("s", "u", "a")
                signs.append((role.upper() if truncated else role) if known else OTHER_TRUNCATED if truncated else OTHER)
        if signs is not None:
            yield current, "".join(signs), len(signs), (last_turn - first_turn + 1 - distinct if distinct else 0), *counts

    return mapped_rows(signed, faults, schema)


def cheapest_edits(faults: DataFrame) -> DataFrame:
    """``faults`` with the cheapest ``audit`` of every conversation and its ``cost``.

    The rows are dealt by ranges of their reversed signs, then id, so even a word
    that very many conversations have in common is spread over tasks.
    """
    columns = faults.columns
    place = columns.index("signs")
    turned = faults.withColumn("turned", F.reverse("signs")).repartitionByRange("turned", "conv_id")
    turned = turned.sortWithinPartitions("turned", "conv_id").select(*columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in faults.schema) + ", cost bigint, audit string"

    def plan(rows: Iterator[tuple]) -> Iterator[tuple]:
        rests = SharedRests()
        for row in rows:
            yield *row, *rests.plan(row[place])

    return mapped_rows(turned, plan, schema)


def apply_edits(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, position, turn, role, text, edit, sha256) of the repaired conversations' turns.

    Each conversation's plan comes first among its rows, so that the turns can be
    edited as they stream by.  ``sha256`` is that of the conversation up to and with
    this turn, as ``role:text`` joined by newlines.
    """
    audits = plans.select("conv_id", "audit").withColumn("planned", F.lit(0))
    rows = turns.withColumn("planned", F.lit(1)).unionByName(audits, allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "planned", *ORDER).select("conv_id", "planned", "turn", "role", "text", "audit")
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, position bigint, turn bigint, role string, text string, edit string, sha256 string"

    def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
        conv, audit, at, position, state, sha = None, "", 0, 0, START, None

        def row(turn, role, text, edit):
            nonlocal position
            sha.update(("\n" if position else "").encode() + f"{role}:{text}".encode())
            position += 1
            return conv, position, turn, role, text, edit, sha.copy().hexdigest()

        def inserted() -> Iterator[tuple]:
            nonlocal at, state
            while at < len(audit) and audit[at] == INSERT:
                at, state = at + 1, _inserted(state)
                yield row(None, ROLES[state], "", INSERT)

        for conv_id, planned, turn, role, text, plan in rows:
            if not planned:
                yield from inserted()
                conv, audit, at, position, state, sha = conv_id, plan, 0, 0, START, hashlib.sha256()
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit != DELETE:
                state = _role_after(edit, role[:1], state)
                yield row(turn, role if edit == KEEP else ROLES[state], text, edit)
        yield from inserted()

    return mapped_rows(rows, edited, schema)


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """(report, repaired turns) of all conversations.

    The report has one row per conversation: ``gaps`` in its turn numbers, turns by
    their first fault (``blank``, ``duplicate``, ``truncated``), ``illegal``
    neighbours, and the ``cost`` and ``audit`` of the cheapest edits: (K)eep 0,
    (R)erole 2, (I)nsert an empty turn 2, (D)elete 3, and 1 for each truncated turn
    that stays.  Blank and repeated turns are always deleted.  Of equally cheap
    edits those that come first in the alphabet are made.

    Null roles and texts count as one blank.  Turns come by number, null first, and
    within one number by role, then text (by a digest where the first 32 characters
    agree).  A null ``conv_id`` is a conversation like
    any other.  Without rows both results are empty.  Other columns are ignored.
    """
    ordered = _ordered(turns, conv_col, turn_col, role_col, text_col)
    report = stored(cheapest_edits(stored(conversation_faults(ordered), "conversation-faults")), "conversation-plans")
    return report, apply_edits(ordered, report)
