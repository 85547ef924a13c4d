"""Repair the structure of conversations: an optional system turn, then user and assistant in turns, ending with the assistant.

Each turn can be kept, given another role or deleted, and empty turns can be put in anywhere. Blank turns and repeats must go.
The cheapest way is found in one pass: conversations are dealt out whole and sorted by turn, and each task reads its share as a
stream. All it carries from turn to turn is the price of the best way to each state of the conversation (nothing yet, system, user or
assistant spoke last). Seen relative to the best, these prices take few values, so one number per turn is enough to trace the
best way back from the end. A conversation of any length passes through: beyond a few megabytes its turns and numbers wait in
the task's own temporary file, which is gone when the task ends.
"""

from __future__ import annotations

import hashlib
import itertools
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
FAULTS = ["blank", "duplicate", "truncated"]
_ROLES = ["user", "assistant"]
_SPACE = " \t\n\x0b\f\r"
#: Bytes of one conversation kept in memory.
_HELD = 16 << 20

# Who spoke last.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
#: Beyond this lead the dearer state can't win any more: the better one can do the same for at most 7 more.
_LEAD = 10


class _Prices:
    """Relative prices of the four states, numbered as they are met, with the way into each state for each kind of turn.

    A kind is 4 * fault + role: fault 0 for none, 1 for blank or duplicate, 2 for truncated; role 0 system, 1 user, 2 assistant, 3 other.
    An edit is a number: 1 for a turn put in before, 2 if the assistant's turn was due, and 4 times the letter's place in "DKR".
    """

    def __init__(self):
        self.known = {((0, 0), None, None, None): 0}
        self.states = list(self.known)
        self.next = [[-1] * 12]
        self.back: list[list] = [[None] * 12]

    def step(self, state: int, kind: int) -> int:
        """The prices after a turn of that kind."""
        fault, role = divmod(kind, 4)
        ways: list[list] = [[] for _ in range(4)]
        for last, price in enumerate(self.states[state]):
            if price is None:
                continue
            cost, order = price
            ways[last].append((cost + DELETE, order, "D", last, 0 | 2 * (last == _USER)))
            if fault == 1:
                continue
            cost += TRUNCATED * (fault == 2)
            if last == _NOTHING and role == 0:
                ways[_SYSTEM].append((cost, order, "K", last, 4))
            for put_in in (0, 1):
                due = last == _USER
                speaks = _ASSISTANT if due != bool(put_in) else _USER
                edit = put_in | 2 * due
                if role == speaks - 1:
                    ways[speaks].append((cost + INSERT * put_in, order, "I" * put_in + "K", last, edit | 4))
                ways[speaks].append((cost + INSERT * put_in + REROLE, order, "I" * put_in + "R", last, edit | 8))
        best = [min(w) if w else None for w in ways]
        least = min(b[0] for b in best if b)
        best = [b if b and b[0] - least <= _LEAD else None for b in best]
        # Of equally cheap ways the first by alphabet wins. No way so far begins another, so their order never changes later.
        order = sorted(b[1:3] for b in best if b)
        made = tuple((b[0] - least, order.index(b[1:3])) if b else None for b in best)
        if made not in self.known:
            self.known[made] = len(self.states)
            self.states.append(made)
            self.next.append([-1] * 12)
            self.back.append([None] * 12)
        self.next[state][kind] = self.known[made]
        self.back[state][kind] = [b and b[3:] for b in best]
        return self.known[made]

    def end(self, state: int) -> tuple[int, int]:
        """(who speaks last in the cheapest way, turns to put in at the end)."""
        missing = {_NOTHING: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}
        ways = [(p[0] + INSERT * missing[s], p[1], s) for s, p in enumerate(self.states[state]) if p]
        last = min(ways)[2]
        return last, missing[last]

    def forward(self, state: int, kinds: list[int]) -> list[int]:
        """The prices before each turn, and after the last."""
        passed, after = [state], self.next
        for kind in kinds:
            now = after[state][kind]
            state = now if now >= 0 else self.step(state, kind)
            passed.append(state)
        return passed

    def trace(self, last: int, passed: list[int], kinds: list[int]) -> tuple[int, list[int]]:
        """(who spoke before these turns, edit of each) on the best way that ends with ``last``."""
        edits = []
        for state, kind in zip(reversed(passed), reversed(kinds)):
            last, edit = self.back[state][kind][last]
            edits.append(edit)
        return last, edits[::-1]


class _Spool:
    """Record batches of one conversation; those beyond ``_HELD`` bytes wait in a temporary file without a name."""

    def __init__(self):
        self.parts, self.held, self.file = [], 0, None

    def append(self, batch: pa.RecordBatch) -> None:
        self.held += batch.nbytes
        if self.held <= _HELD:
            self.parts.append(batch)
            return
        self.file = self.file or tempfile.TemporaryFile()
        written = batch.serialize()
        self.parts.append((self.file.seek(0, 2), written.size, batch.schema))
        self.file.write(written)

    def read(self, i: int) -> pa.RecordBatch:
        part = self.parts[i]
        if isinstance(part, pa.RecordBatch):
            return part
        self.file.seek(part[0])
        return pa.ipc.read_record_batch(pa.py_buffer(self.file.read(part[1])), part[2])


class _Seen:
    """Hashes met in one conversation, as a few sorted arrays."""

    def __init__(self):
        self.parts: list[np.ndarray] = []

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), bool)
        for part in self.parts:
            found |= part[np.minimum(np.searchsorted(part, hashes), len(part) - 1)] == hashes
        return found

    def add(self, hashes: np.ndarray) -> None:
        self.parts.append(np.unique(hashes))
        while len(self.parts) > 1 and 2 * len(self.parts[-1]) >= len(self.parts[-2]):
            self.parts.append(np.union1d(self.parts.pop(), self.parts.pop()))


def _starts(ids: pa.Array) -> np.ndarray:
    """Where a row's id differs from that of the row before; nulls are one id."""
    if len(ids) < 2:
        return np.zeros(len(ids), np.int64)
    a, b = ids[1:], ids[:-1]
    differ = pc.or_(pc.fill_null(pc.not_equal(a, b), False), pc.not_equal(a.is_null(), b.is_null()))
    return np.concatenate([[0], np.flatnonzero(differ.to_numpy(zero_copy_only=False)) + 1])


def _edited(rows: pa.RecordBatch, edits: np.ndarray, after: np.ndarray, first_step: np.ndarray) -> pa.RecordBatch:
    """One row per edit. ``after``: turns to put in behind a row; ``first_step``: the number of a row's first edit."""
    before = edits & 1
    count = before + 1 + after
    row = np.repeat(np.arange(len(edits)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    put_in = nth != before[row]
    due = (edits[row] >> 1) & 1
    letter = edits[row] >> 2
    # At the end the assistant speaks last.
    speaks = np.where(nth > before[row], (count[row] - nth) % 2, due ^ (nth & 1))
    new_role = pa.array(_ROLES).take(pa.array(speaks))
    taken = rows.take(pa.array(row))
    mark = pa.array(put_in)
    null = lambda c: pc.if_else(mark, pa.scalar(None, taken.column(c).type), taken.column(c))
    columns = {
        "conv_id": taken.column("conv_id"),
        "step": pa.array(first_step[row] + nth),
        "turn": null("turn"),
        "old_role": null("role"),
        "fault": null("fault"),
        "edit": pc.if_else(mark, "I", pa.array(["D", "K", "R"]).take(pa.array(letter))),
        "role": pc.if_else(pa.array(put_in | (letter == 2)), new_role, taken.column("role")),
        "text": pc.if_else(mark, "", taken.column("text")),
    }
    return pa.RecordBatch.from_pydict(columns)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prices = _Prices()
    rows_of, ways_of, seen, state, current = _Spool(), _Spool(), _Seen(), 0, None

    def finish() -> Iterator[pa.RecordBatch]:
        """Edits of the conversation that was open: traced from its end, then written from its start."""
        last, missing = prices.end(state)
        edits_of = _Spool()
        for i in reversed(range(len(ways_of.parts))):
            way = ways_of.read(i)
            last, edits = prices.trace(last, way.column("state").to_pylist(), way.column("kind").to_pylist())
            edits_of.append(pa.RecordBatch.from_pydict({"edit": pa.array(edits, pa.int8())}))
        step, n = 0, len(rows_of.parts)
        for i in range(n):
            edits = edits_of.read(n - 1 - i).column("edit").to_numpy().astype(np.int64)
            after = np.zeros(len(edits), np.int64)
            after[-1] = missing if i == n - 1 else 0
            count = (edits & 1) + 1 + after
            yield _edited(rows_of.read(i), edits, after, step + np.cumsum(count) - count)
            step += int(count.sum())

    for batch in batches:
        if not batch.num_rows:
            continue
        starts = _starts(batch.column("conv_id"))
        part = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, batch.num_rows)))
        first = batch.column("conv_id")[0].as_py()
        goes_on = bool(rows_of.parts) and first == current
        if rows_of.parts and not goes_on:
            yield from finish()
        if not goes_on:
            rows_of, ways_of, seen, state = _Spool(), _Spool(), _Seen(), 0

        fault = batch.column("_fault").to_numpy().astype(np.int64)
        hashes = batch.column("_hash").to_numpy()
        order = np.lexsort((hashes, part))
        again = np.zeros(len(part), bool)
        again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (part[order[1:]] == part[order[:-1]])
        own = slice(0, int(starts[1]) if len(starts) > 1 else len(part))
        again[own] |= seen.holds(hashes[own])
        fault[again & (fault != 1)] = 2
        named = pa.array([None, *FAULTS]).take(pa.array(fault))
        rows = pa.RecordBatch.from_arrays([batch.column(c) for c in ("conv_id", "turn", "role", "text")] + [named], ["conv_id", "turn", "role", "text", "fault"])
        kinds = (np.array([0, 1, 1, 2])[fault] * 4 + batch.column("_role").to_numpy()).tolist()

        bounds = [*starts.tolist(), len(kinds)]
        whole: list[int] = []
        after = np.zeros(len(kinds), np.int64)
        for low, high in itertools.pairwise(bounds):
            passed = prices.forward(state, kinds[low:high])
            if (low == 0 and goes_on) or high == len(kinds):
                # Not all of it is in this batch, or the next may bring more.
                rows_of.append(rows.slice(low, high - low))
                ways_of.append(pa.RecordBatch.from_pydict({"state": pa.array(passed[:-1], pa.int32()), "kind": pa.array(kinds[low:high], pa.int8())}))
                state = passed[-1]
                if high < len(kinds):
                    yield from finish()
                    rows_of, ways_of, seen, state = _Spool(), _Spool(), _Seen(), 0
                continue
            last, after[high - 1] = prices.end(passed[-1])
            whole += prices.trace(last, passed[:-1], kinds[low:high])[1]
        if whole:
            low = bounds[1] if goes_on else 0
            edits, after = np.array(whole), after[low : low + len(whole)]
            count = (edits & 1) + 1 + after
            before = np.cumsum(count) - count
            yield _edited(rows.slice(low, len(whole)), edits, after, before - before[starts[part[low : low + len(whole)]] - low])
        current = batch.column("conv_id")[-1].as_py()
        seen.add(hashes[starts[-1] :])
    if rows_of.parts:
        yield from finish()


def _stream(turns: DataFrame) -> DataFrame:
    """Turns by conversation, each conversation whole and in order, with what can be told of a turn by itself."""
    text = F.coalesce("text", F.lit(""))
    end = F.substring(F.rtrim(text, F.lit(_SPACE)), -1, 1)
    fault = F.when(end == "", 1).when(end.isin(".", "!", "?"), 0).otherwise(3)
    known = F.when(F.length("role") > 0, F.position(F.substring("role", 1, 1), F.lit("sua"))).otherwise(0)
    described = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), fault.cast("byte").alias("_fault"),
        F.when(known > 0, known - 1).otherwise(3).cast("byte").alias("_role"),
    )
    dealt = described.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return dealt.withColumn("_hash", F.xxhash64("role", "text"))


def repair_turns(turns: DataFrame) -> DataFrame:
    """One row for each edit that makes the conversations of ``turns`` (conv_id, turn, role, text) legal at the least cost.

    ``edit`` is K for a turn kept as it was, R for one with a new role (cost 3), D for one deleted (4) and I for an empty one put in (3).
    A kept or re-roled turn that is cut short, so that its last letter isn't one of ".!?", costs 3 more. Of equally cheap ways,
    that whose edits come first by alphabet is taken. ``fault`` is the turn's first of blank, duplicate (role and text as in an earlier
    turn) and truncated, or null. Leave out the rows with D and sort by conv_id and ``step`` to read the repaired conversations.

    Turns are taken by ``turn`` (null first), then role and text. Rows without conv_id are one conversation. A null role or text is
    empty. Roles go by their first letter; one that is none of s, u and a can't be kept. Other columns are left out.
    """
    kind = turns.schema
    fields = f"conv_id {kind['conv_id'].dataType.simpleString()}, step long, turn {kind['turn'].dataType.simpleString()}, old_role string"
    return _stream(turns).mapInArrow(_repair, f"{fields}, fault string, edit string, role string, text string")


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Report:
    """What one conversation's edits add up to."""

    def __init__(self, conv_id):
        self.conv_id, self.faults, self.illegal, self.cost, self.audit = conv_id, dict.fromkeys(FAULTS, 0), 0, 0, []
        self.first = self.turn = self.role = None
        self.turns, self.digest, self.written = 0, hashlib.sha256(), False

    def add(self, turns: list, old_roles: list, faults: list, edits: list, roles: list, texts: list) -> None:
        self.audit.append("".join(edits))
        for turn, old_role, fault, edit, role, text in zip(turns, old_roles, faults, edits, roles, texts):
            if edit != "D":
                self.digest.update(f"{chr(10) * self.written}{role}:{text}".encode())
                self.written = True
            self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
            if edit == "I":
                continue
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED * (fault == "truncated" and edit != "D")
            if self.role is not None and self.role + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = old_role[:1]
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, report, kind = ["conv_id", *(c.split()[0] for c in _REPORT.split(", "))], None, None
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, kind if not i else None) for i, c in enumerate(zip(*rows))], names)
    for batch in batches:
        if not batch.num_rows:
            continue
        kind, done = batch.schema.field("conv_id").type, []
        columns = [batch.column(c).to_pylist() for c in ("turn", "old_role", "fault", "edit", "role", "text")]
        # A conversation's first edit is number 0.
        opens = set(np.flatnonzero(batch.column("step").to_numpy() == 0).tolist())
        for low, high in itertools.pairwise(sorted({0, *opens, batch.num_rows})):
            if low in opens:
                if report:
                    done.append(report.row())
                report = _Report(batch.column("conv_id")[low].as_py())
            report.add(*(c[low:high] for c in columns))
        if done:
            yield batch_of(done)
    if report:
        yield batch_of([report.row()])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, what the repair costs and what comes of it.

    ``gaps`` counts the numbers missing between the first and last ``turn``; ``blank``, ``duplicate`` and ``truncated`` the turns with that
    fault; ``illegal`` the neighbours whose roles can't follow one another. ``audit`` has the edits of ``repair_turns`` as letters and
    ``repaired_sha256`` the digest of the repaired conversation, written as lines of "role:text".
    """
    return repair_turns(turns).mapInArrow(_report, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_REPORT}")
