"""Repair of conversations against a search over all scripts. The chat turns are made up for the tests."""

import hashlib
import itertools
import random
from functools import lru_cache

from pyspark.sql import functions as F

from candlelake.llm import conversation_repair as repair

DDL = "conv_id long, turn long, role string, text string, audit int, place int"


AFTER = {"": "su", "s": "u", "u": "a", "ua": "u"}  # end of the initials so far: what may follow


@lru_cache(maxsize=None)
def best_script(turns, end="", insertions=3):
    """Least (cost, letters) over all edits of ``(initial, extra cost if it stays)``, by trying each."""
    filled = {"a": "ua"}.get(AFTER[end][-1], "u")
    edits = [("I", 3, turns, filled, insertions - 1)] if insertions else []
    if turns:
        (initial, extra), rest = turns[0], turns[1:]
        edits.append(("D", 4, rest, end, 3))
        if extra >= 0:
            edits.append(("R", 3 + extra, rest, filled, 3))
            if initial and initial in AFTER[end]:
                edits.append(("K", extra, rest, {"a": "ua"}.get(initial, initial), 3))
    found = [(0, "")] if not turns and end in ("", "ua") else []
    for letter, cost, rest, to, left in edits:
        below = best_script(rest, to, left)
        if below:
            found.append((below[0] + cost, letter + below[1]))
    return min(found, default=None)


def test_script_equals_search_over_all_edits():
    kinds = [("s", 0), ("u", 0), ("a", 0), ("a", 3), ("u", -1), (" ", 0)]
    for n in range(5):
        for turns in itertools.product(kinds, repeat=n):
            assert repair.script(list(turns)) == best_script(turns), turns


def test_script_of_long_conversations_does_not_depend_on_blocks(monkeypatch):
    rng = random.Random(3)
    for n in (63, 64, 65, 200):
        turns = [(rng.choice("suauauaua "), rng.choice([-1, 0, 0, 0, 3])) for _ in range(n)]
        in_blocks = repair.script(turns)
        monkeypatch.setattr(repair, "BLOCK", 1000)
        for k in range(n, -1, -1):  # from the end, so that no search goes deep
            wanted = best_script(tuple(turns[k:]))
        assert repair.script(turns) == in_blocks == wanted
        monkeypatch.undo()


def plain(rows):
    """Counts, repaired lines and script of one conversation of ``(turn, role, text)``."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    seen, turns, counts, white = set(), [], dict(blank=0, duplicate=0, truncated=0), " \t\n\v\f\r"
    for _, role, text in rows:
        extra = 0
        if not text.strip(white):
            fault, extra = "blank", -1
        elif (role, text) in seen:
            fault, extra = "duplicate", -1
        elif text.strip(white)[-1] not in ".!?":
            fault, extra = "truncated", 3
        else:
            fault = None
        if fault:
            counts[fault] += 1
        seen.add((role, text))
        turns.append((role[:1], extra))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, letters = best_script(tuple(turns))
    lines, left = [], iter(rows)
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(left)[1:]
        if letter in "IR":
            role = "assistant" if lines and lines[-1][0] == "u" else "user"
        if letter != "D":
            lines.append(f"{role}:{text}")
    return gaps, *counts.values(), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_summary_equals_plain_repair(spark):
    rng = random.Random(1)
    texts = ["Yes.", "No!", "And then", " ", "", None, "Où?  ", "x" * 5000 + ".", " "]
    roles = ["system", "user", "assistant", "user", "assistant", None, "", "tool"]
    rows = [(c if c else None, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts), 1, 2)
            for c in range(60) for _ in range(rng.randint(1, 9))]
    rows += rows[:40]
    frame = spark.createDataFrame(rows, DDL)
    ids = spark.createDataFrame([(3,), (1000,)], "conv_id long")
    found = {row[0]: tuple(row)[1:] for row in repair.summary(frame, ids).collect()}
    wanted = {c: plain([row[1:4] for row in rows if row[0] == c]) for c in {row[0] for row in rows}}
    wanted[1000] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == wanted


def test_repaired_turns_and_no_turns(spark):
    frame = spark.createDataFrame(
        [(1, 4, "assistant", "Hello.", 0, 0), (1, 2, "system", "Be kind.", 0, 0), (2, 0, "user", " ", 0, 0)], DDL)
    turns = repair.repaired(frame, repair.audits(frame)).orderBy("place")
    assert [tuple(row) for row in turns.collect()] == [
        (1, 0, "system", "Be kind."), (1, 1, "user", ""), (1, 2, "assistant", "Hello.")]
    none = frame.where(F.lit(False))
    assert repair.summary(none).count() == repair.repaired(none, repair.audits(none)).count() == 0
