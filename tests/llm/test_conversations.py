"""The conversations are made up for these tests; their faults are put in on purpose."""

import hashlib
import itertools
import random
import re

from eventide.llm.conversations import cheapest_repair, plan_repairs, repair_conversations, repaired_conversations

GRAMMAR = re.compile(r"(s?(ua)+)?")


def all_repairs(rows):
    """Cost, audit and initials of every edit sequence with up to two inserted turns in a row."""
    inserted = [("", "")] + [("I" * n, "".join(p)) for n in (1, 2) for p in itertools.product("ua", repeat=n)]
    found = [(5 * len(a), a, p) for a, p in inserted]
    for initial, must_go, truncated in rows:
        edits = [(2, "D", "")]
        if not must_go:
            edits += [(5 * truncated, "K", initial), (1 + 5 * truncated, "R", "u"), (1 + 5 * truncated, "R", "a")]
        found = [(c + d + 5 * len(b), a + e + b, p + q + r) for c, a, p in found for d, e, q in edits for b, r in inserted]
    return [(c, a) for c, a, p in found if GRAMMAR.fullmatch(p)]


def test_search_matches_all_edit_sequences():
    rng = random.Random(7)
    for _ in range(400):
        rows = [(rng.choice("ssuuuaaax"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randrange(4))]
        assert cheapest_repair(rows) == min(all_repairs(rows))


def test_search_is_linear_in_long_conversations():
    rng = random.Random(8)
    cost, audit = cheapest_repair([(rng.choice("uuaas"), rng.random() < 0.1, rng.random() < 0.1) for _ in range(100_000)])
    assert len(audit.replace("I", "")) == 100_000 and cost > 0


def expected(rows):
    """Faults and transcript by reading the rows one after another."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults, state = set(), [0, 0, 0], []
    for _, role, text in rows:
        body = text.strip("\x20\t\n\v\f\r")
        fault = 0 if not body else 1 if (role, text) in seen else 2 if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            faults[fault] += 1
        state.append((role[:1], fault in (0, 1), fault == 2))
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(state, state[1:]))
    cost, audit = cheapest_repair(state)
    lines, left = [], iter(rows)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)[1:]
        if letter in "IR":
            role = "assistant" if lines and lines[-1][0] == "u" else "user"
        if letter != "D":
            lines.append(f"{role}:{text}")
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_transcripts(spark):
    rng = random.Random(9)
    texts = ["Yes.", "No!", "and then", " \n", "", None, "Why?", "Ok. ", "ß\vé.", "long " * 3000 + "."]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(texts))
            for c in [None, *range(40)] for _ in range(rng.randrange(1, 12))]
    rows += [(50, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(3000)] + [(51, None, None, None)] * 3
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string").repartition(4)
    got = {r["conv_id"]: tuple(r)[1:] for r in repaired_conversations(table).collect()}
    assert got == {c: expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert got[50][5:7] == (0, "K" * 3000)


def test_repaired_turns(spark):
    rows = [(1, 1, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (2, 0, "user", " "), (3, 0, "user", "Hi."), (3, 1, "assistant", "Yes.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = [tuple(r) for r in repair_conversations(table, plan_repairs(table)).orderBy("conv_id", "place").collect()]
    assert turns == [(3, 0, "K", "user", "Hi."), (3, 1, "K", "assistant", "Yes.")]


def test_empty_table(spark):
    assert repaired_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
