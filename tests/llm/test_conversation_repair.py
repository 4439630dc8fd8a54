"""Conversation repair against a plain version that compares whole edit strings. All turns are made up for the tests."""

import hashlib
import random

import pytest

from tabprep.llm import conversation_repair as repairs

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain(turns):
    """Faults and repair of (turn, role, text) rows."""
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.sha256(f"{t[1]}\0{t[2]}".encode()).hexdigest()))
    counts, seen, faults = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in turns:
        bare = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        if fault:
            counts[fault] += 1
    best = {"": (0, "", ())}

    def grow(ways):
        for _ in range(3):
            for state, (cost, edits, lines) in list(ways.items()):
                new = (cost + 2, edits + "I", (*lines, f"{NAMES[NEXT[state]]}:"))
                ways[NEXT[state]] = min(ways.get(NEXT[state], new), new)
        return ways

    for (_, role, text), fault in zip(turns, faults):
        options = []
        for state, (cost, edits, lines) in grow(best).items():
            options.append((state, (cost + 3, edits + "D", lines)))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                options.append((NEXT[state], (cost + 2, edits + "R", (*lines, f"{NAMES[NEXT[state]]}:{text}"))))
                if role[:1] == NEXT[state] or role[:1] == "s" and state == "":
                    options.append((role[:1], (cost, edits + "K", (*lines, f"{role}:{text}"))))
        best = {}
        for state, way in options:
            best[state] = min(best.get(state, way), way)
    cost, edits, lines = min(way for state, way in grow(best).items() if state in ("", "a"))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *counts.values(), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("segment", [1000, 3])
def test_repair_equals_plain_version(spark, monkeypatch, segment):
    monkeypatch.setattr(repairs, "SEGMENT", segment)
    chance = random.Random(segment)
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(chance.randint(1, 12)):
            role = chance.choice(["user", "assistant", "user", "assistant", "system", None, "tool", ""])
            text = chance.choice(["Yes.", "No!\n", "and then", "", " \t", None, "Why?", f"Number {turn}.", f"Cut {turn}", "é."])
            rows += [(conv, chance.choice([turn, turn, turn + 2, None]), role, text, "x")] * chance.choice([1, 1, 1, 2])
    rows += [(99, k, ("user", "assistant")[k // 2 % 2], f"Turn {k}" + "." * (k % 3), "x") for k in range(200)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(4)
    found = {r[0]: tuple(r)[1:] for r in repairs.repair(table).collect()}
    assert len(found) == 62
    for conv in found:
        assert found[conv] == plain([r[1:4] for r in rows if r[0] == conv]), conv


def test_common_start_of_trails_built_from_other_pieces():
    root = repairs.Trail()
    a = repairs.Trail(repairs.Trail(root, "KKD"), "RK")
    b = repairs.Trail(repairs.Trail(repairs.Trail(root, "K"), "KDR"), "DK")
    assert repairs.comes_first(b, a) and not repairs.comes_first(a, b)
    assert repairs.comes_first(root, a) and not repairs.comes_first(a, a)


def test_colliding_hashes_do_not_change_the_order(monkeypatch):
    monkeypatch.setattr(repairs, "_PRIME", 3)
    chance = random.Random(1)
    for _ in range(300):
        trails = []
        root = repairs.Trail()
        for _ in range(2):
            trail = root
            for _ in range(chance.randint(0, 6)):
                trail = repairs.Trail(trail, "".join(chance.choice("DK") for _ in range(chance.randint(1, 2))))
            trails.append(trail)
        assert repairs.comes_first(*trails) == (trails[0].text() < trails[1].text())


def test_no_turns(spark):
    assert repairs.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
