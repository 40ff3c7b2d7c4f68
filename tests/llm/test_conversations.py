"""Conversation repair against all possible edits of small made-up conversations."""

import hashlib
import random
import re
from itertools import product

from basketlens.llm import conversations

SCHEMA = "conv_id bigint, turn int, role string, text string, cost string"


def cheapest(turns):
    """Cost, letters and result of the best edits, by trying all of them."""
    seen, rows, faults = set(), [], []
    for turn, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0], t[1] is not None, t[1], t[2] or "")):
        text = text or ""
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
        faults.append(fault)
    found = []
    for letters in product("KRD", repeat=len(rows)):
        for inserts in product(range(3), repeat=len(rows) + 1):
            if 5 * sum(inserts) > 2 * len(rows):
                continue
            audit, cost, out = "", 0, []
            for n, letter, (role, text, fault) in zip(inserts, [*letters, ""], [*rows, (None, None, None)]):
                audit += "I" * n + letter
                cost += 5 * n
                out += [("?", "")] * n
                if letter == "D":
                    cost += 2
                elif letter:
                    cost += (letter == "R") + 5 * (fault == "truncated") + 1000 * (fault in ("blank", "duplicate"))
                    out.append((role if letter == "K" else "?", text))
            first = bool(out and (out[0][0] or "").startswith("s"))
            wanted = ["user", "assistant"] * len(out)
            fits = (len(out) - first) % 2 == 0 and (len(out) != 1)
            named = [(w if r == "?" else r, t) for (r, t), w in zip(out[first:], wanted)]
            fits &= all(r and r[0] == w[0] for (r, _), w in zip(named, wanted))
            if fits and cost < 1000:
                found.append((cost, audit, "\n".join(f"{r}:{t}" for r, t in out[:first] + named)))
    return *min(found), faults


def test_repairs_are_the_cheapest_edits_of_all(spark):
    rng = random.Random(3)
    # Made-up turns: blank, repeated and truncated ones, unknown roles, equal and missing turn numbers.
    chats = {0: [(0, "user", "Hi."), (0, "user", "Hi."), (None, None, None)], 1: [(2, "system", "Be kind.")]}
    for i in range(2, 120):
        chats[i] = [
            (rng.choice([n, n, n, None, n + 1]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(["Yes.", "No!", "so \n", " ", "", None, f"A{n}?\t", f"B{n}."]))
            for n in range(rng.randint(1, 4))
        ]
    rows = [(i, *turn, "x") for i, turns in chats.items() for turn in turns]
    found = {r["conv_id"]: r for r in conversations.audit_repairs(conversations.repair(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert found.keys() == chats.keys()
    for i, turns in chats.items():
        cost, audit, text, faults = cheapest(turns)
        row = found[i]
        assert (row["cost"], row["audit"], row["repaired_sha256"]) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {t[0] for t in turns} - {None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_long_conversations_and_empty_tables(spark, monkeypatch):
    # A made-up conversation of user turns only: every second one gets the other role.
    rows = [(1, i, "user", f"Number {i}.", "x") for i in range(5000)]
    edits = conversations.repair(spark.createDataFrame(rows, SCHEMA)).collect()
    assert "".join(e["edit"] for e in edits) == "KR" * 2500
    assert [e["turn"] for e in edits] == list(range(5000))
    assert conversations.audit_repairs(conversations.repair(spark.createDataFrame([], SCHEMA))).count() == 0


def test_settled_edits_leave_the_result_alone():
    rng = random.Random(8)
    turns = [(i, rng.choice([None, "truncated", "blank"]), rng.choice(["user", "assistant", "system"]), "x") for i in range(3000)]

    def letters(settle):
        found, open_ = [], conversations.Repair()
        for turn in turns:
            open_.add(*turn)
            if settle and open_.turns % settle == 0:
                found += open_.settled()
        assert not settle or len(found) > 2000
        return "".join(e.letter for e in found + open_.finish())

    assert letters(7) == letters(500) == letters(0)


def test_colliding_hashes_are_noticed(monkeypatch):
    monkeypatch.setattr(conversations, "_PRIME", 3)
    rng = random.Random(1)
    root = conversations.Edit(None, "")
    nodes = [(root, "")]
    for _ in range(300):
        before, text = rng.choice(nodes[-20:])
        letter = rng.choice("DIKR")
        if text + letter not in {t for _, t in nodes}:
            nodes.append((conversations.Edit(before, letter), text + letter))
    for _ in range(3000):
        (a, x), (b, y) = rng.choice(nodes), rng.choice(nodes)
        assert conversations.comes_first(a, b) == (x < y)
