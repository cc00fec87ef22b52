"""Repairing the structure of conversations at the least cost.

A well-formed conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Rows can be kept, given another role, deleted, or joined
by inserted empty turns, each at a price. The cheapest edits of each conversation are
found by depth-first branch and bound over its rows: what the rest of a conversation
costs at least bounds every prefix, the best repair so far cuts those that can't beat
it, and a table of the cheapest way to each row and grammar state drops the others.

The search needs a few bytes of each row and takes time in proportion to them. As the
edits of a conversation are one string, one task searches it. Texts pass by only once,
in order, when the edits are carried out, and are never gathered by conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import stored

# Prices of the edits, and of a truncated row that stays.
REROLE, DELETE, INSERT, STAYS_TRUNCATED = 1, 2, 5, 5

# Grammar states: at the start, after a system, user or assistant turn. A conversation may end in START or ANSWERED.
START, OPENED, ASKED, ANSWERED = range(4)
NEXT = [{"s": OPENED, "u": ASKED}, {"u": ASKED}, {"a": ANSWERED}, {"u": ASKED}]
# The turn that can follow each state wherever it stands, its state, and the cost of inserting turns up to a possible end.
TURN = ["user", "user", "assistant", "user"]
AFTER = [ASKED, ASKED, ANSWERED, ASKED]
ENDING = (0, 2 * INSERT, INSERT, 0)

LEGAL = ("su", "ua", "au")


def _options(state: int, initial: str, must_go: bool, truncated: bool) -> Iterator[tuple[int, str, int]]:
    """Cost, letter and next state of each edit that a row allows."""
    yield DELETE, "D", state
    if not must_go:
        stays = STAYS_TRUNCATED if truncated else 0
        if initial in NEXT[state]:
            yield stays, "K", NEXT[state][initial]
        yield REROLE + stays, "R", AFTER[state]


def cheapest_repair(rows: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and audit of the cheapest edits of a conversation; of equal ones, the audit that sorts first.

    ``rows`` gives each row's role initial, whether it has to go and whether it is truncated. The
    audit has a letter for each edit in order: Keep, Rerole, Delete or Insert.
    """
    # bounds[i][state]: what the rows from i on cost at least.
    bounds = [ENDING]
    for row in reversed(rows):
        least = [min(cost + bounds[-1][to] for cost, _, to in _options(state, *row)) for state in range(4)]
        bounds.append(tuple(min(least[s], INSERT + least[AFTER[s]], 2 * INSERT + least[AFTER[AFTER[s]]]) for s in range(4)))
    bounds.reverse()
    reached: dict[tuple[int, int], int] = {}
    best: tuple[int, str] | None = None
    letters: list[str] = []
    stack = [(0, "", 0, START, 0)]
    while stack:
        depth, letter, at, state, cost = stack.pop()
        # Prefixes come in the order of their bounds, then of their letters: a later one has to be cheaper.
        if best and cost + bounds[at][state] >= best[0] or reached.get((at, state), cost + 1) <= cost:
            continue
        reached[at, state] = cost
        del letters[max(0, depth - 1):]
        letters.append(letter)
        if at == len(rows) and state in (START, ANSWERED):
            best = (cost, "".join(letters))
            continue
        steps = [(cost + INSERT, "I", at, AFTER[state])]
        if at < len(rows):
            steps += [(cost + price, edit, at + 1, to) for price, edit, to in _options(state, *rows[at])]
        steps.sort(key=lambda s: (s[0] + bounds[s[2]][s[3]], s[1]), reverse=True)
        stack += [(len(letters) + 1, edit, to, after, total) for total, edit, to, after in steps]
    return best


def _order() -> list[Column]:
    """Rows of a conversation by turn, nulls first; rows of the same turn by role and text."""
    return [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("begins"), F.col("key")]


def _rows(rows: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    said = rows.select(F.col(f"`{conv_id}`").alias("conv"), F.col(f"`{turn}`").cast("long").alias("turn"),
                       F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    return said.withColumns({"begins": F.left("text", F.lit(32)), "key": F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary")))})


def _batches_by_row(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def plan_repairs(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    Returns for each ``conv_id``: ``gaps`` (missing turn numbers between the least and the
    greatest), the numbers of ``blank`` rows (no text but ASCII white space), ``duplicate`` rows
    (role and text of an earlier row) and ``truncated`` rows (the last character isn't one of
    ``.!?``), where a row's first fault counts, ``illegal`` (neighbouring roles that can't follow
    each other), ``cost`` and ``audit`` as in `cheapest_repair`. Blank and duplicate rows have to go.
    Null roles and texts count as empty; rows without a turn number come first; rows without a
    conversation id form one conversation. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    last = F.right(F.rtrim(F.translate("text", "\t\n\v\f\r", "     ")), F.lit(1))
    seen = _rows(rows, conv_id, turn, role, text).select(
        "conv", "turn", "role", "begins", "key", F.left("role", F.lit(1)).alias("initial"), (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("truncated"))
    ordered = seen.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "conv").sortWithinPartitions(*_order())
    schema = pa.schema([("conv", pa.null()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        kind = None

        def batch() -> pa.RecordBatch:
            columns = list(zip(*done))
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *(pa.array(c, f.type) for c, f in zip(columns[1:], list(schema)[1:]))], names=schema.names)

        def close() -> None:
            known = {t for t in (turns[0], turns[1]) if t is not None}
            gaps = turns[1] - turns[0] + 1 - turns[2] if known else 0
            done.append((now, gaps, *faults, illegal, *cheapest_repair(state)))

        now, first = None, True
        for piece in batches:
            kind = piece.column("conv").type
            for conv, number, initial, key, blank, truncated in _batches_by_row([piece.select(["conv", "turn", "initial", "key", "blank", "truncated"])]):
                if first or conv != now:
                    if not first:
                        close()
                        if len(done) == 10_000:
                            yield batch()
                    now, first = conv, False
                    state, keys, faults, illegal, before, turns = [], set(), [0, 0, 0], 0, None, [None, None, 0]
                if number is not None and number != turns[1]:
                    turns = [number if turns[0] is None else turns[0], number, turns[2] + 1]
                illegal += before is not None and before + initial not in LEGAL
                before = initial
                fault = 0 if blank else 1 if key in keys else 2 if truncated else None
                keys.add(key)
                if fault is not None:
                    faults[fault] += 1
                state.append((initial, fault in (0, 1), fault == 2))
        if not first:
            close()
        if done:
            yield batch()

    conv = rows.schema[conv_id].dataType.simpleString()
    names = ", ".join(f"{c} long" for c in schema.names[1:-1])
    return ordered.mapInArrow(run, f"conv {conv}, {names}, audit string").withColumnRenamed("conv", conv_id)


def repair_conversations(rows: DataFrame, plans: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Carry out the edits that `plan_repairs` found for the same rows.

    Returns the rows of the repaired conversations: ``conv_id``, ``place`` (from 0), ``edit``
    (the letter of its edit), ``role`` and ``text``. Each conversation's rows follow each other in
    one partition. Conversations that lose all rows don't appear.
    """
    spark = rows.sparkSession
    said = _rows(rows, conv_id, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select(F.col(f"`{conv_id}`").alias("conv"), "audit")
    both = said.withColumn("row", F.lit(True)).unionByName(heads.withColumn("row", F.lit(False)), allowMissingColumns=True)
    order = _order()
    ordered = both.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "conv").sortWithinPartitions(order[0], "row", *order[1:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[tuple] = []
        size, place, state, left = 0, 0, START, iter("")
        now = kind = None

        def add(edit: str, who: str, what: str) -> None:
            nonlocal place, state, size
            made.append((now, place, edit, who, what))
            place, state, size = place + 1, NEXT[state][who[:1]], size + len(what)

        def batch() -> pa.RecordBatch:
            nonlocal size
            size = 0
            columns = [pa.array(c, k) for c, k in zip(zip(*made), (kind, pa.int64(), pa.string(), pa.string(), pa.string()))]
            made.clear()
            return pa.RecordBatch.from_arrays(columns, names=["conv", "place", "edit", "role", "text"])

        for piece in batches:
            kind = piece.column("conv").type
            for conv, row, audit, who, what in _batches_by_row([piece.select(["conv", "row", "audit", "role", "text"])]):
                if not row:
                    for _ in left:  # turns inserted at the end of the conversation before
                        add("I", TURN[state], "")
                    now, place, state, left = conv, 0, START, iter(audit)
                    continue
                while (edit := next(left)) == "I":
                    add("I", TURN[state], "")
                if edit != "D":
                    add(edit, who if edit == "K" else TURN[state], what)
                if len(made) >= 5000 or size > 1 << 22:
                    yield batch()
        for _ in left:
            add("I", TURN[state], "")
        if made:
            yield batch()

    conv = rows.schema[conv_id].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv {conv}, place long, edit string, role string, text string").withColumnRenamed("conv", conv_id)


def transcript_digests(turns: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """SHA-256 of each transcript: its ``role:text`` lines in UTF-8, joined by newlines.

    ``turns`` comes from `repair_conversations`; the digests are carried from row to row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for piece in batches:
            done = []
            for conv, place, who, what in _batches_by_row([piece]):
                if place == 0:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{who}:{what}".encode())
            kind = piece.column(0).type
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], names=["conv", "transcript_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([digest.hexdigest()])], names=["conv", "transcript_sha256"])

    conv = turns.schema[conv_id].dataType.simpleString()
    return turns.select(conv_id, "place", "role", "text").mapInArrow(run, f"conv {conv}, transcript_sha256 string").withColumnRenamed("conv", conv_id)


def repaired_conversations(rows: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired transcript of each conversation (``conv_id``, ``turn``, ``role``, ``text``)."""
    plans = stored(rows.sparkSession, plan_repairs(rows), "repairs")
    digests = transcript_digests(repair_conversations(rows, plans)).withColumnRenamed("conv_id", "_of")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_of")), "left").select(
        *plans.columns, F.coalesce("transcript_sha256", nothing).alias("repaired_sha256"))
