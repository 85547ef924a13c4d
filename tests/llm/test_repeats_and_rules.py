"""URL rules, runs of repeated words and conversation repair, against plain-Python versions on small rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from crawlspan.llm import periodic_runs, queries, turn_repair, url_rules


def judged(url: str | None, rules: list[tuple], default: str) -> tuple:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, default)


def test_urls_get_the_longest_rule(spark):
    rng = random.Random(5)
    hosts = ["com", "a.com", "b.a.com", "x.b.a.com", "aa.com", "net", "a.net", "", "com.", ".com", "a\x01com"]
    paths = ["", "/", "/en/", "/en/x", "/e", "/de/" + "x" * 300]
    rules = sorted({(rng.choice(hosts), rng.choice(paths)) for _ in range(25)})
    rules = [(h, p, rng.choice(["allow", "block"])) for h, p in rules]
    urls = [None, "", "no url", "://", "http:/a.com/", "http://A.com", "http://a.com?x://net/", "x\n://b.A.com/en/\n?"]
    urls += [f"{rng.choice(['http', ''])}://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', 'x', '?q', '#f'])}" for _ in range(400)]
    urls += ["https://b.a.com/en/x"] * 600
    rows = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "id long, url string, extra string")
    given = spark.createDataFrame([*rules, (None, "/", "block"), ("com", "/x", None)], "host string, path string, verdict string")
    found = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(rows, given, default="ask").collect()}
    assert found == {i: judged(u, rules, "ask") for i, u in enumerate(urls)}


def test_url_rules_replace_columns_of_the_same_name_and_take_empty_tables(spark):
    rows = spark.createDataFrame([("https://a.com/", 7, "old")], "url string, n int, Path string")
    given = spark.createDataFrame([("COM", None, "allow"), ("com", "", "block")], "host string, path string, verdict string")
    assert url_rules.judge_urls(rows, given).collect() == [("https://a.com/", 7, "a.com", "/", "com", "block")]
    assert url_rules.judge_urls(rows, given.limit(0)).collect() == [("https://a.com/", 7, "a.com", "/", None, "allow")]
    assert url_rules.judge_urls(rows.limit(0), given).collect() == []


def test_pages_are_judged_as_in_plain_python(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").select("page_id", "url").collect()
    found = {r[0]: tuple(r)[1:] for r in queries.judged_urls(spark, f"{data_root}/sf0.001").collect()}
    assert found == {r["page_id"]: judged(r["url"], queries.URL_RULES, "allow") for r in pages}
    assert {"com/", "example.com/en/", "net/fr/", None} <= {v[2] for v in found.values()}


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = max(i + 1, j)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> list[str]:
    words = rng.choices("abcdeABCDE"[: rng.choice([1, 2, 4, 10])], k=rng.choice([0, 3, 20, 150]))
    for _ in range(rng.choice([0, 1, 3])):
        phrase = rng.choices(["a", "A", "the", "é", "日本"], k=rng.randint(1, 9)) * rng.randint(2, 8)
        at = rng.randint(0, len(words))
        words[at:at] = phrase[: len(phrase) - rng.randint(0, 2)]
    return words


def test_runs_equal_a_search_over_all_periods(spark):
    rng = random.Random(8)
    docs = [repetitive(rng) for _ in range(400)] + [["x"] * 5000, [], ["x"] * 5, ["x"] * 6]
    texts = [rng.choice([" ", "\n\t", "  "]).join(d) + rng.choice(["", " "]) for d in docs]
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "id int, text string")
    found = {r["id"]: r["f"] for r in rows.select("id", periodic_runs.without_runs(F.col("text")).alias("f")).collect()}
    assert found.pop(-1) == ([], "")
    for i, words in enumerate(docs):
        runs = runs_of(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs
        gone = {x for start, length, period in runs for x in range(start + period, start + length)}
        assert found[i]["text"] == " ".join(w for x, w in enumerate(words) if x not in gone)


def test_run_report_picks_the_longest_run(spark):
    # Made-up words.
    text = "x y z " + "a b " * 4 + "q " + "c d e f " * 5 + "g"
    rows = spark.createDataFrame([(1, text), (2, "a b c"), (None, None)], "doc_id long, text string")
    found = {r[0]: tuple(r)[1:] for r in periodic_runs.run_report(rows).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert found[1] == (2, 12, 20, 4, 5000, digest("3,8,2\n12,20,4\n"), digest("x y z a b q c d e f g"))
    assert found[2] == (0, None, None, None, None, digest(""), digest("a b c"))
    assert found[None] == (0, None, None, None, None, digest(""), digest(""))


def test_long_texts_of_few_words_take_little_time():
    import time

    import pyarrow as pa

    rng, began = random.Random(1), time.process_time()
    for text in ("a " * 200_000, " ".join(rng.choices("ab", k=100_000)), (" ".join(rng.choices("abcdefgh", k=2000)) + " ") * 40):
        periodic_runs._without_runs(pa.array([text]))
    assert time.process_time() - began < 20


# Turns made up for the tests.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi."),
    (2, 0, "assistant", "Yes."), (2, 1, "user", "And now"), (2, 4, "user", "  "), (2, 5, "user", "Why?"), (2, 5, "user", "Why?"),
    (3, None, "tool", "Result."), (4, 1, "system", "Alone."), (None, 2, None, None), (None, 1, "user", "Who?"),
]


def test_conversations_are_repaired_at_the_least_cost(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("step", F.lit("clash"))
    edits = turn_repair.repair_turns(rows).orderBy("conv_id", "step").collect()
    of = lambda c: [(r["edit"], r["role"], r["text"], r["fault"]) for r in edits if r["conv_id"] == c]
    assert of(1) == [("K", "system", "Be kind.", None), ("K", "user", "Hello.", None), ("K", "assistant", "Hi.", None)]
    assert of(3) == [("D", "tool", "Result.", None)]
    assert of(None) == [("K", "user", "Who?", None), ("D", "", "", "blank"), ("I", "assistant", "", None)]
    found = {r["conv_id"]: r for r in turn_repair.repair_report(rows).collect()}
    assert found[1][1:7] == (0, 0, 0, 0, 0, 0) and found[1]["audit"] == "KKK"
    assert found[2][1:7] == (2, 1, 1, 1, 3, 3 + 3 + 4 + 3 + 4) and found[2]["audit"] == "IKKDRD"
    assert found[2]["repaired_sha256"] == hashlib.sha256(b"user:\nassistant:Yes.\nuser:And now\nassistant:Why?").hexdigest()
    assert turn_repair.repair_report(rows.limit(0)).collect() == []


@pytest.mark.parametrize("held", [1, 16 << 20])
def test_a_giant_conversation_passes_in_batches(spark, held, monkeypatch):
    """It repeats user, assistant, assistant: the cheapest is an empty user turn before each third."""
    monkeypatch.setattr(turn_repair, "_HELD", held)
    made = spark.range(30_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"),
    )
    report = next(r for b in turn_repair._report(turn_repair._repair(iter(turn_repair._stream(made).toArrow().to_batches(500)))) for r in b.to_pylist())
    assert (report["cost"], report["audit"], report["illegal"], report["gaps"]) == (30_000, "KKIK" * 10_000, 10_000, 0)
