"""Similar documents, repeated lines and benchmark passages against plain searches over all pairs."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from crawlspan.llm import passages, repeated_lines, similar_sets
from crawlspan.llm.setup import prepare


def changed(words, edits, seed):
    rng, words = random.Random(seed), list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def groups(rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    top = list(range(len(rows)))

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            top[root(a)] = root(b)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted((str(rows[i][0]), len(sets[i]), str(least.get(root(i)))) for i in range(len(rows)))


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_groups_lose_no_link(spark, made_up, scratch, monkeypatch, size, percent):
    prepare(spark)
    monkeypatch.setattr(similar_sets, "TILE_SETS", 8)
    base = made_up(150, 1)
    texts = [changed(base, i % 9, i) for i in range(60)]
    texts += [changed(made_up(n, n), e, e) for n in (4, 12, 40, 700) for e in (0, 0, 1, 2)]
    rows = [(i * 3 + 1, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(0, " ".join(base).upper()), (5, None), (6, ""), (8, " \t"), (9, "one"), (11, "ONE"), (None, "one two"), (None, "x"), rows[0]]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component_id int")
    got = similar_sets.similar_groups(df, f"{scratch}/similar", size, percent).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == groups(rows, size, percent)


def test_signatures_are_not_stored(spark, scratch, made_up):
    prepare(spark)
    df = spark.createDataFrame([(i, " ".join(made_up(300, i))) for i in range(20)], "doc_id long, text string")
    similar_sets.similar_groups(df, f"{scratch}/similar", 5, 80)
    assert not [c for c, kind in spark.read.parquet(f"{scratch}/similar/signed").dtypes if kind != "bigint"]


def test_only_texts_that_stand_for_a_class_are_read_again():
    batch = pa.RecordBatch.from_pydict({"id": pa.array([7, None, 3, 7, 9, -4], pa.int64()), "text": list("abcdef")})
    assert similar_sets.with_ids(batch, np.array([-4, 7, 8]))["text"].to_pylist() == ["a", "d", "f"]
    assert similar_sets.with_ids(batch, np.array([similar_sets.NO_ID, 3]))["text"].to_pylist() == ["b", "c"]
    assert similar_sets.with_ids(batch, np.array([], np.int64)).num_rows == 0


def test_repeated_and_missing_ids_still_link(spark, scratch, made_up):
    """One id has two texts with near copies of their own; other near copies have no id at all."""
    prepare(spark)
    a, b, c = (made_up(200, i) for i in (1, 2, 3))
    rows = [(5, a), (5, b), (2, changed(a, 1, 1)), (1, changed(b, 1, 2)), (None, c), (None, changed(c, 1, 3)), (8, changed(c, 1, 4)), (None, ["alone"])]
    rows = [(i, " ".join(text)) for i, text in [*rows, rows[0]]]
    got = similar_sets.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/similar", 3, 90).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == groups(rows, 3, 90)


def test_an_empty_table_has_no_groups(spark, scratch):
    prepare(spark)
    df = spark.createDataFrame([], "doc_id long, text string")
    assert similar_sets.similar_groups(df, f"{scratch}/a", 3, 90).count() == 0
    assert repeated_lines.without_repeats(df, f"{scratch}/b").count() == 0


def kept_lines(rows, least_words):
    """Texts after deletion, by trying every run from every line against all runs that start earlier."""
    lines = [[x.strip() for x in (t or "").split("\n")] for _, t in rows]
    full = [[i for i, x in enumerate(own) if x] for own in lines]
    starts = [(d, i) for d in range(len(rows)) for i in range(len(full[d]))]
    drop = set()
    for n, (d, i) in enumerate(starts):
        best = 0
        for e, j in starts[:n]:
            same = 0
            while i + same < len(full[d]) and j + same < len(full[e]) and lines[d][full[d][i + same]] == lines[e][full[e][j + same]]:
                same += 1
            best = max(best, same)
        if sum(len(lines[d][q].split()) for q in full[d][i : i + best]) >= least_words:
            drop |= {(d, q) for q in full[d][i : i + best]}
    return [None if t is None else "\n".join(x for q, x in enumerate(t.split("\n")) if (d, q) not in drop) for d, (_, t) in enumerate(rows)]


@pytest.mark.parametrize("least_words", [1, 8])
def test_later_copies_of_line_runs_go(spark, scratch, least_words):
    prepare(spark)
    rng = random.Random(3)
    pool = ["short", "a line of five words", "another line with six words here", "Yes.", "", "  ", *(f"line {i} of its own" for i in range(8))]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 14)))) for i in range(40)]
    rows += [(40, rows[3][1] + "\n" + rows[5][1]), (41, None), (42, ""), (43, "same\n" * 40 + "end")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("text", "body")
    got = {r.doc_id: r.body for r in repeated_lines.without_repeats(df.coalesce(1), f"{scratch}/lines", text="body", least_words=least_words).collect()}
    assert [got[i] for i in range(len(rows))] == kept_lines(rows, least_words)


def test_passages_with_edits_are_found_and_clean_texts_are_not(spark, made_up):
    prepare(spark)
    items = [(i, " ".join(made_up(40, 50 + i))) for i in range(8)] + [(8, None), (9, "tiny"), (None, " ".join(made_up(30, 77)))]
    rng, docs, want = random.Random(5), [], set()
    for d in range(60):
        text = " ".join(made_up(120, 500 + d))
        if d % 3 == 0:
            item = d % 8
            part = list(items[item][1][: 80 + d])
            for _ in range(d % 5):
                part[rng.randrange(len(part))] = rng.choice(["", "q", "zz"])
            text = f"é{text[:200]} {''.join(part).upper() if d % 2 else ''.join(part)}\n{text[200:]}"
            want.add((d, item))
        docs.append((d, text))
    docs += [(90, None), (91, ""), (92, "tiny")]
    got = passages.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert all(0 <= r.start < r.end <= len(docs[r.doc_id][1]) and r.end - r.start >= 70 for r in got)


def test_excerpts_from_anywhere_in_an_item_are_found(spark, made_up):
    prepare(spark)
    items = [(i, " ".join(made_up(60, 50 + i))) for i in range(4)]
    rng, docs = random.Random(8), []
    for d in range(120):
        start = 1 + d * 2
        part = list(items[d % 4][1][start : start + passages.WINDOW])
        for at in rng.sample(range(len(part)), d % (passages.EDITS + 1)):
            part[at] = "#"
        text = " ".join(made_up(60, 900 + d))
        docs.append((d, f"{text[:150]}|{''.join(part)}|{text[150:]}"))
    got = passages.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(d, d % 4) for d in range(120)}


@pytest.mark.parametrize("small,large", [(4, 5), (8, 10)])
def test_short_similar_sets_share_the_signatures_asked_for(small, large):
    for seed in range(3000):
        elements = np.sort(np.random.default_rng(seed).integers(0, 1 << 63, large, dtype=np.uint64))
        both = np.concatenate([elements[:small], elements])
        found, first, least = similar_sets.signatures(both, np.array([0, small, small + large]), 80)
        shared = np.intersect1d(found[: first[1]], found[first[1] :]) & np.uint64(1)
        assert any((shared == side).sum() >= least[:, side].max() for side in (0, 1)), seed


def test_repeated_lines_without_spaces_go(spark, scratch):
    prepare(spark)
    long = ["这是一段没有空格的重复文字它应当被删除", "これはくりかえしのながいぶんしょうです", "ข้อความนี้ยาวและไม่มีช่องว่างระหว่างคำเลย", "x/" * 70]
    short = ["是的。", "はい", "ใช่", "Yes."]
    rows = [(i, "\n".join(x for line in zip(long, short) for x in (line[0], f"own {i} {line[1]}", line[1], f"{line[1]} {i}"))) for i in range(2)]
    got = repeated_lines.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), f"{scratch}/lines", least_words=8).collect()
    first, second = (r.text for r in sorted(got, key=lambda r: r.doc_id))
    assert first == rows[0][1]
    assert second.split("\n") == [x for x in rows[1][1].split("\n") if x not in long]


def test_two_copies_of_a_very_long_text_are_cut_quickly(spark):
    import time

    import pyarrow as pa

    n, began = 100_000, time.process_time()
    text = "\n".join(f"one two three four {i}" for i in range(n))
    runs = [{"p": i, "length": n - i} for i in range(n - 1)]
    kind = pa.list_(pa.struct([("p", pa.int64()), ("length", pa.int64())]))
    cut = repeated_lines._without(8).func(pa.array([text]), pa.array([runs], kind)).to_pylist()[0]
    assert cut == {"text": "", "removed": n}
    assert time.process_time() - began < 10


def plain_alignment(window: bytes, region: bytes, slack: int) -> int:
    """Least edits between a window and a part of the region that starts at most ``slack`` bytes in, by the whole table."""
    last = [0 if j <= slack else 99 for j in range(len(region) + 1)]
    for i, byte in enumerate(window, 1):
        now = [last[0] + 1]
        for j in range(1, len(region) + 1):
            now.append(min(last[j - 1] + (region[j - 1] != byte), last[j] + 1, now[-1] + 1))
        last = now
    return min(last)


def test_alignment_of_many_windows_equals_the_whole_table():

    rng, slack = random.Random(4), passages.EDITS * 3 + 2
    windows, regions = [], []
    for i in range(60):
        window = bytes(rng.choices(b"abcd ", k=rng.choice([30, 80])))
        region = bytearray(window)
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(len(region))
            region[at : at + rng.randint(0, 1)] = bytes(rng.choices(b"abcd ", k=rng.randint(0, 1)))
        windows.append(window)
        regions.append(bytes(rng.choices(b"xyz", k=rng.randint(3, 8))) + bytes(region) + b"xyz")
    padded = lambda rows, n: np.array([list(r[:n].ljust(n, b"~")) for r in rows], np.uint8)
    sizes = lambda rows: np.array([len(r) for r in rows])
    edits, start, end = passages.align(padded(windows, 80), sizes(windows), padded(regions, 81 + slack), sizes(regions), slack)
    for i, (window, region) in enumerate(zip(windows, regions)):
        want = plain_alignment(window, region, slack)
        if want <= passages.EDITS:
            assert edits[i] == want
            assert plain_alignment(window, region[start[i] : end[i]], 0) <= want + 1 and 0 <= start[i] <= slack


def test_indented_code_is_compared_without_its_indents():
    import time

    import pyarrow as pa

    rng = random.Random(2)
    name = lambda: "".join(rng.choices("abcdefgh", k=6))
    line = lambda: " " * rng.choice([4, 8, 12, 16, 20]) + rng.choice([f"for {name()} in range({name()}):", f"self.{name()} = {name()}({name()})", "# " + "-" * 60])
    items = ["\n".join(line() for _ in range(12)) for _ in range(40)]
    whole = lambda text: passages.compared(*passages.text_bytes(pa.array([text])))
    index = passages.PassageIndex([whole(x)[0].tobytes() for x in items])
    text = "\n".join(line() for _ in range(500)) + "\n" + items[7].replace("    ", "\t")
    began = time.process_time()
    plain, first, _ = whole(text)
    assert [k for _, k in index.search(plain, np.asarray(first))] == [7]
    assert time.process_time() - began < 10
