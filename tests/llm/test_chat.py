"""Chat repair against a search over all ways, and across tasks."""

import itertools

from crawlspan.llm import chat

CODE = {"s": 0, "u": 1, "a": 2, "x": 3}


def cost_of(codes, steps, after):
    total = chat.INSERT_COST * len(after)
    for code, (inserted, role, joined) in zip(codes, steps):
        total += chat.INSERT_COST * len(inserted) + chat.RELABEL_COST * (role != code) + chat.JOIN_COST * joined
    return total


def legal(steps, after):
    roles = []
    for inserted, role, joined in steps:
        roles += [*inserted] if joined else [*inserted, role]
        if joined and (not roles or roles[-1] != role):
            return False
    roles += after
    body = roles[1:] if roles[:1] == [0] else roles
    return bool(body) and len(body) % 2 == 0 and all(r == 1 + i % 2 for i, r in enumerate(body))


def cheapest(codes):
    """Least cost over every combination of roles, joins and up to two insertions before each turn and at the end."""
    gaps = [g for n in range(3) for g in itertools.product(range(3), repeat=n)]
    choices = [(g, r, j) for g in gaps for r in range(3) for j in (False, True) if not (g and j)]
    return min(
        cost_of(codes, steps, after)
        for steps in itertools.product(choices, repeat=len(codes)) for after in gaps if legal(steps, after)
    )


def test_repair_is_legal_and_cheapest():
    for n in (1, 2):
        for codes in itertools.product(range(4), repeat=n):
            steps, after = chat.repair(codes)
            assert legal(steps, after)
            assert cost_of(codes, steps, after) == cheapest(codes)


def test_regular_conversations_stay_as_they_are():
    steps, after = chat.repair(tuple(CODE[c] for c in "suaua"))
    assert [r for _, r, _ in steps] == [0, 1, 2, 1, 2] and not after and not any(i or j for i, _, j in steps)


def test_one_conversation_over_many_tasks_equals_one_task(spark):
    # Turns made up for the test: one conversation holds most rows; some have no id, role or text.
    rows = [(7, i, "uuaxsau"[i % 7], f"t{i}") for i in range(400)] + [(1, 0, "u", None), (1, 1, None, "b"), (None, 0, "a", "c"), (None, 0, "u", "")]
    names = {"u": "user", "a": "assistant", "s": "system", "x": "tool", None: None}
    rows = [(c, t, names[r], x, "extra") for c, t, r, x in rows]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rendered string")
    got = chat.format_chats(df).collect()
    assert len(got) == len(rows)
    steps, after = chat.repair(tuple(CODE.get("uuaxsau"[i % 7]) for i in range(400)))
    own = sorted((r for r in got if r.conv_id == 7), key=lambda r: r.turn)
    as_steps = [((1,) * r.inserted_before, chat.ROLES.index(r.role), r.joined) for r in own]
    codes = [CODE["uuaxsau"[i % 7]] for i in range(400)]
    assert cost_of(codes, as_steps, after) == cost_of(codes, steps, after)
    whole = "".join(r.rendered for r in own)
    assert whole.count("<|end|>") == whole.count("<|user|>") + whole.count("<|assistant|>") + whole.count("<|system|>")
    assert whole.endswith("<|end|>\n") and "t0" in whole and "t399" in whole


def test_an_empty_table_gives_no_rows(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.format_chats(df).count() == 0
