"""Repair the roles of conversations at least cost and render them for chat training.

Legal conversations have an optional system turn first, then user and assistant turns in
alternation, and end with the assistant. A turn may join the message before it, change its
role, or follow empty inserted messages. The cheapest way through the automaton of legal
turns is found by dynamic programming; of equally cheap ways the one that keeps earlier
turns as they are wins.

Costs of a stretch of turns combine like matrices (minimum of sums), so a conversation that
spans many tasks is solved from one small matrix for each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlspan.session import work_dir

ROLES = ("system", "user", "assistant")
JOIN_COST, RELABEL_COST, INSERT_COST = 1, 2, 3

#: State: the role of the last message, or START before the first.
START = 3
_STATES = range(4)
_NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
_FINAL = 2
_FAR = 1 << 40

#: What to do with a turn: roles of empty messages put before it, its role, and whether it joins the last message.
Step = tuple[tuple[int, ...], int, bool]


def _insertions(state: int) -> list[tuple[int, tuple[int, ...]]]:
    """(state, inserted roles) reachable from a state with up to two empty messages."""
    found = [(state, ())]
    for s, roles in found:
        if len(roles) < 2:
            found += [(r, (*roles, r)) for r in _NEXT[s]]
    return found


def _steps(code: int) -> dict[tuple[int, int], tuple[int, Step]]:
    """Cheapest step for a turn of role ``code`` (3: no known role) between each two states."""
    best: dict[tuple[int, int], tuple[int, Step]] = {}

    def offer(a: int, b: int, cost: int, step: Step) -> None:
        if (a, b) not in best or cost < best[a, b][0]:
            best[a, b] = cost, step

    for a in _STATES:
        for s, inserted in _insertions(a):
            for role in _NEXT[s]:
                offer(a, role, INSERT_COST * len(inserted) + RELABEL_COST * (role != code), (inserted, role, False))
        if a != START:
            offer(a, a, JOIN_COST + RELABEL_COST * (a != code), ((), a, True))
    return best


STEPS = [_steps(code) for code in range(4)]
#: Cost and empty messages to end a conversation in each state.
ENDS = [min(((INSERT_COST * len(r), r) for s, r in _insertions(a) if s == _FINAL)) for a in _STATES]


def stretch_costs(codes: list[int]) -> np.ndarray:
    """Least cost of a stretch of turns between each two states."""
    costs = np.where(np.eye(4, dtype=bool), 0, _FAR)
    single = [np.array([[s.get((a, b), (_FAR,))[0] for b in _STATES] for a in _STATES]) for s in STEPS]
    for code in codes:
        costs = np.minimum((costs[:, :, None] + single[code][None]).min(axis=1), _FAR)
    return costs


@lru_cache(10_000)
def repair(codes: tuple[int, ...], start: int = START, end: int | None = None) -> tuple[list[Step], tuple[int, ...]]:
    """The cheapest steps for a stretch of turns, and the empty messages after it.

    With ``end`` the stretch must stop in that state and gets nothing after it.
    """
    # Least cost from each state before turn i to the end.
    ahead = [[ENDS[s][0] if end is None else _FAR * (s != end) for s in _STATES]]
    for code in reversed(codes):
        ahead.append([min((c + ahead[-1][b] for (a, b), (c, _) in STEPS[code].items() if a == s), default=_FAR) for s in _STATES])
    ahead.reverse()
    steps, state = [], start
    for i, code in enumerate(codes):
        ways = [(c + ahead[i + 1][b], c, b, step) for (a, b), (c, step) in STEPS[code].items() if a == state]
        _, _, state, step = min(ways, key=lambda w: (w[0], w[1], w[2]))
        steps.append(step)
    return steps, ENDS[state][1] if end is None else ()


def render(role: int, text: str) -> str:
    """Start of a message with its first text; the end mark comes with what follows."""
    return f"<|{ROLES[role]}|>\n{text}"


END_MARK = "\n<|end|>\n"
TURNS = "role string, inserted_before int, joined boolean, rendered string"


def _codes(roles: pa.Array) -> list[int]:
    return [ROLES.index(r) if r in ROLES else 3 for r in ((x or "").strip().lower() for x in roles.to_pylist())]


def _crossings(edges: list) -> dict[tuple[int, int], tuple[int, int | None]]:
    """(task, 0 for its first or -1 for its last stretch) to (state before, state after or None at the end).

    ``edges`` has for each task in order (task, first id, its costs, last id, its costs, whether both are one).
    """
    stretches = [(p, side, i, np.array(c).reshape(4, 4)) for p, a, ca, b, cb, one in edges for side, i, c in ([(0, a, ca)] if one else [(0, a, ca), (-1, b, cb)])]
    found: dict[tuple[int, int], tuple[int, int | None]] = {}
    for _, group in groupby(stretches, key=lambda s: s[2]):
        group = list(group)
        ahead = [np.array([cost for cost, _ in ENDS])]
        for *_, costs in reversed(group):
            ahead.append((costs + ahead[-1]).min(axis=1))
        ahead.reverse()
        state = START
        for i, (task, side, _, costs) in enumerate(group):
            after = int((costs[state] + ahead[i + 1]).argmin())
            found[task, side] = state, None if i == len(group) - 1 else after
            state = after
    return found


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conversation, turn, role, inserted_before, joined, rendered) for every turn.

    The ``rendered`` texts of a conversation, in order of turn, make up its whole training text.
    Turns with equal numbers go by role and text; null texts are empty; roles other than system, user and assistant
    are relabelled. A turn without conversation id is a conversation of its own.
    """
    spark = turns.sparkSession
    work_dir(spark)
    named = turns.select(
        F.coalesce(F.col(conversation).cast("string"), F.concat(F.lit("\0"), F.xxhash64(turn, role, text).cast("string"))).alias("_key"),
        F.col(conversation).alias("_id"), F.col(turn).alias("_turn"), F.col(role).alias("_role"), F.col(text).alias("_text"),
    )
    order = ["_key", "_turn", "_role", F.xxhash64("_text")]
    rows = named.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = last = None
        for batch in batches:
            for key, group in groupby(zip(batch.column(0).to_pylist(), _codes(batch.column(1))), key=lambda r: r[0]):
                costs = stretch_costs([c for _, c in group])
                if last and last[0] == key:
                    costs = np.minimum((last[1][:, :, None] + costs[None]).min(axis=1), _FAR)
                last = key, costs
                if first is None or first[0] == key:
                    first = last
        if first:
            flat = [[c.ravel().tolist()] for c in (first[1], last[1])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([first[0]]), pa.array(flat[0], pa.list_(pa.int64())),
                 pa.array([last[0]]), pa.array(flat[1], pa.list_(pa.int64())), pa.array([first[0] == last[0]])],
                ["task", "a", "ca", "b", "cb", "one"],
            )

    # One row for each task comes to the driver.
    found = rows.select("_key", "_role").mapInArrow(edges, "task int, a string, ca array<long>, b string, cb array<long>, one boolean")
    states = _crossings(sorted(tuple(r) for r in found.collect()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        table = pa.Table.from_batches(list(batches))
        if not len(table):
            return
        keys, codes, texts = table["_key"].to_pylist(), _codes(table["_role"]), table["_text"].to_pylist()
        made, row = [], 0
        while row < len(keys):
            stop = row
            while stop < len(keys) and keys[stop] == keys[row]:
                stop += 1
            side = 0 if row == 0 else -1 if stop == len(keys) else None
            start, end = states[task, side] if side is not None else (START, None)
            steps, after = repair(tuple(codes[row:stop]), start, end)
            for i, (inserted, role, joined) in enumerate(steps):
                before = "" if i == 0 and start == START else "\n" if joined else END_MARK
                body = texts[row + i] or ""
                piece = before + (body if joined else "".join(render(r, "") + END_MARK for r in inserted) + render(role, body))
                if i == len(steps) - 1 and end is None:
                    piece += END_MARK + "".join(render(r, "") + END_MARK for r in after)
                made.append((ROLES[role], len(inserted), joined, piece))
            row = stop
        for batch in table.select(["_id", "_turn"]).add_column(0, "n", pa.array(range(len(table)))).to_batches(max_chunksize=10_000):
            part = [made[i] for i in batch.column("n").to_pylist()]
            columns = [pa.array(c, t) for c, t in zip(zip(*part), (pa.string(), pa.int32(), pa.bool_(), pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], ["_id", "_turn", "role", "inserted_before", "joined", "rendered"])

    kinds = dict(named.dtypes)
    out = rows.select("_key", "_id", "_turn", "_role", "_text").mapInArrow(write, f"_id {kinds['_id']}, _turn {kinds['_turn']}, {TURNS}")
    return out.withColumnsRenamed({"_id": conversation, "_turn": turn})
