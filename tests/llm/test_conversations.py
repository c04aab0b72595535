"""The chat turns in these tests are made up."""

import hashlib
import itertools
import random
import re

from quiver.llm import conversations
from quiver.llm.conversations import FIELDS, Conversation, Moves, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, conv string, place int"


def faults(turns):
    """The first fault of each turn, by looking back at all earlier ones."""
    out = []
    for i, (_, role, text) in enumerate(turns):
        shown = re.findall("[^\x20\x09-\x0d]", text)
        seen = any((r, t) == (role, text) for _, r, t in turns[:i])
        out.append("blank" if not shown else "duplicate" if seen else "" if shown[-1] in ".!?" else "truncated")
    return out


def cheapest(turns):
    """The cheapest repair by trying every combination of edits and up to two inserts at each place."""
    best = None
    kinds = faults(turns)
    for edits in itertools.product(*(("D",) if k in ("blank", "duplicate") else "DKR" for k in kinds)):
        for inserts in itertools.product(range(3), repeat=len(turns) + 1):
            cost, lines, initials, audit = 5 * sum(inserts), [], "", ""
            for (_, own, text), kind, edit, n in zip([*turns, (0, "", "")], [*kinds, ""], [*edits, ""], inserts, strict=True):
                for letter in "I" * n + edit:
                    audit += letter
                    cost += {"I": 0, "D": 2, "R": 1, "K": 0}[letter] + 5 * (kind == "truncated" and letter in "KR")
                    if letter != "D":
                        role = own if letter == "K" else "assistant" if initials[-1:] == "u" else "user"
                        lines.append(f"{role}:{'' if letter == 'I' else text}")
                        initials += role[:1] or "?"
            if re.fullmatch("(s?(ua)+)?", initials):
                best = min(best or (cost, audit, lines), (cost, audit, lines))
    return best


def report(turns):
    cost, audit, lines = cheapest(turns)
    numbers = sorted({t for t, _, _ in turns if t is not None})
    kinds = faults(turns)
    pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(turns)]
    return (
        numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0,
        *map(kinds.count, ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_repairs_equal_brute_force(spark):
    rng, rows, expected = random.Random(4), [], {}
    for conv in range(150):
        turns = [
            (rng.choice([None, 0, 1, 2, 5]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(["a.", "b!", "c", " \n", "", "d?  ", "e.\xa0"]))
            for _ in range(rng.randrange(1, 4))
        ]
        rows += [(conv, *t, None, None) for t in turns]
        expected[conv] = report(sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2])))
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4), reports_only=True).collect()
    assert {r["conv_id"]: tuple(r[c] for c in FIELDS) for r in found} == expected


def test_rows_of_a_repair(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 3, "user", "Well?"), (1, 4, "tool", "Yes."), (1, 6, "assistant", "So."), (None, None, None, None)]
    out = repair_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).orderBy("conv_id", "place").collect()
    assert [tuple(r)[:5] for r in out[:2]] == [(None, 0, "D", "", ""), (None, 1, None, None, None)]
    assert out[1]["audit"] == "D" and out[1]["sha256"] == hashlib.sha256().hexdigest() and out[1]["blank"] == 1
    kept = [(r["role"], r["text"]) for r in out[2:] if r["edit"] and r["edit"] != "D"]
    last = out[-1]
    assert (last["gaps"], last["duplicate"], last["illegal"]) == (1, 1, 4)
    assert last["sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    assert re.fullmatch("s(ua)+", "".join(r[0] for r, _ in kept))
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversation_goes_through_files(monkeypatch):
    def edits():
        conversation, rng = Conversation("x", Moves()), random.Random(1)
        for turn in range(5000):
            conversation.add(turn, rng.choice(["user", "assistant", "system"]), f"{turn}" + rng.choice([".", ""]), False)
        return list(conversation.repaired())

    whole = edits()
    monkeypatch.setattr(conversations, "HELD_BYTES", 512)
    assert edits() == whole and len(whole) > 5000


def test_few_distinct_steps():
    moves, rng = Moves(), random.Random(2)
    state = conversations.START
    for _ in range(200_000):
        state, _, _ = moves.step(state, rng.choice("suax"), rng.random() < 0.2, rng.random() < 0.2)
    assert len(moves.pointers) < 5000  # numbers of two bytes are enough
