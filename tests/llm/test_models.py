"""Language profiles and the bigram model, on texts made up for the tests."""

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from crawlspan.llm import language, ngram_lm
from crawlspan.llm.setup import prepare


def in_language(letters, n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, weights=range(len(letters), 0, -1), k=rng.randint(2, 7))) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    prepare(spark)
    kinds = {"xa": "etaoinsr", "xb": "aeiklmou", "xc": "éèàçtrnl"}
    rows = [(k, in_language(letters, 30, i)) for k, letters in kinds.items() for i in range(20)]
    rows += [(None, "no label"), ("xa", None), ("xb", "")]
    profiles = language.language_profiles(spark.createDataFrame(rows, "lang string, text string"))
    assert set(profiles) == set(kinds) and all(len(p) <= language.PROFILE_SIZE for p in profiles.values())
    new = [(k, in_language(letters, 25, 100 + i)) for k, letters in kinds.items() for i in range(20)]
    odd = [("und", None), ("und", ""), ("und", "12 *** 3")]
    df = spark.createDataFrame(new + odd, "want string, text string")
    got = df.select("want", language.language_of(F.col("text"), profiles).alias("f")).collect()
    assert sum(r.want == r.f.lang for r in got) >= 0.97 * len(got)
    assert all(0 <= r.f.score <= 1 for r in got) and all(r.f.lang == "und" for r in got if r.want == "und")


def test_letter_grams_are_the_same_alone_and_in_a_batch():
    texts = ["Ab c", None, "", "é!", "\0x", "ab  C"]
    grams, first = language.letter_grams(texts)
    for i, text in enumerate(texts):
        assert sorted(grams[first[i] : first[i + 1]]) == sorted(language.letter_grams([text])[0])
    assert sorted(language.letter_grams(["ab c"])[0]) == sorted(language.letter_grams(["AB--c"])[0])


def in_habitual_order(n, seed):
    """Words of which each is mostly followed by one of three others."""
    rng, word, text = random.Random(seed), 0, []
    for _ in range(n):
        word = rng.choice([word * 7 + 1, word * 7 + 2, word * 5 + 3]) % 400 if rng.random() < 0.9 else rng.randrange(400)
        text.append(f"w{word}")
    return " ".join(text)


def tokens(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "\n"]


def test_base_score_is_exact_and_the_model_beats_it_on_unseen_texts(spark, scratch, monkeypatch):
    prepare(spark)
    monkeypatch.setattr(ngram_lm, "HEAD", 50)
    train = [in_habitual_order(200, i) for i in range(60)] + [None, "", "One\ttwo É ONE"]
    new = [in_habitual_order(60, 900 + i) for i in range(10)] + [None, "never met"]
    model, words = ngram_lm.train(spark.createDataFrame([(t,) for t in train], "text string"), f"{scratch}/lm")
    df = spark.createDataFrame(list(enumerate(train + new)), "score long, text string").withColumnRenamed("score", "place")
    got = {r.place: r for r in ngram_lm.score(df, model, words, f"{scratch}/lm").collect()}
    counts = collections.Counter(t for text in train for t in tokens(text))
    total = sum(counts.values()) + len(counts) + 1
    for i, text in enumerate(train + new):
        own = tokens(text)
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(t in counts for t in own))
        assert math.isclose(got[i].base_score, sum(math.log10((counts[t] + 1) / total) for t in own), rel_tol=1e-9)
        assert got[i].score <= 0
    unseen = range(len(train), len(train) + 10)
    assert sum(got[i].score for i in unseen) > sum(got[i].base_score for i in unseen)


def test_scores_equal_a_plain_model_up_to_the_levels(spark, scratch):
    """Each count is off by less than one level, so each token by at most two: its own and that of the word before."""
    prepare(spark)
    train = [in_habitual_order(300, i) for i in range(40)]
    gibberish = " ".join("".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=8)) for i in range(60))
    new = [in_habitual_order(60, 900 + i) for i in range(5)] + ["w1 W2 unheard w3", None, gibberish]
    model, words = ngram_lm.train(spark.createDataFrame([(t,) for t in train], "text string"), f"{scratch}/lm")
    got = {r.place: r for r in ngram_lm.score(spark.createDataFrame(list(enumerate(new)), "place long, text string"), model, words, f"{scratch}/lm").collect()}
    seen = [tokens(t) for t in train]
    counts = collections.Counter(t for text in seen for t in text)
    pairs = collections.Counter(p for text in seen for p in zip([text[-1], *text], text))
    letters = collections.Counter(c for text in train for c in text if c != " ") + collections.Counter({"end": sum(counts.values()) - len(train)})
    n, size = sum(counts.values()), sum(letters.values()) + 257 - 32
    unseen = max(sum(c == 1 for c in counts.values()), 1) / n
    for i, text in enumerate(new):
        own, want = tokens(text), 0.0
        for before, token in zip([own[-1], *own], own):
            weight = ngram_lm.PAIR_WEIGHT if before in counts else 0
            if token in counts:
                share = pairs[before, token] / counts[before] if weight else 0
                want += math.log10(weight * share + (1 - weight) * (1 - unseen) * counts[token] / n)
            else:
                want += math.log10((1 - weight) * unseen) + sum(math.log10((letters[c] + 1) / size) for c in [*token, "end"])
        assert abs(got[i].score - want) <= 2 * math.log10(ngram_lm.LEVEL_BASE) * len(own), text
    assert got[7].score / got[7].n_tokens < min(got[i].score / got[i].n_tokens for i in range(5)) - 3


def test_the_filter_never_forgets_a_count(spark):
    prepare(spark)
    items = np.random.default_rng(1).integers(0, 1 << 63, 3000, dtype=np.uint64)
    counts = np.arange(1, 3001)
    df = spark.createDataFrame(pa.table({"item": items.view(np.int64), "n": counts}).to_pandas())
    found = ngram_lm._filter_of(df, 3000).levels(items)
    assert (found >= ngram_lm.level_of(counts)).all() and (found == ngram_lm.level_of(counts)).mean() > 0.9


def test_a_filter_larger_than_one_part_scores_alike(spark, scratch, monkeypatch):
    prepare(spark)
    df = spark.createDataFrame([(i, in_habitual_order(200, i)) for i in range(60)] + [(60, None), (61, "never met")], "place long, text string")
    model, words = ngram_lm.train(df.where("place < 50").select("text"), f"{scratch}/whole")
    whole = {r.place: r for r in ngram_lm.score(df, model, words, f"{scratch}/whole").collect()}
    monkeypatch.setattr(ngram_lm, "MOST_FILTER_BYTES", 6000)
    model, words = ngram_lm.train(df.where("place < 50").select("text"), f"{scratch}/parts")
    parts = {r.place: r for r in ngram_lm.score(df, model, words, f"{scratch}/parts").collect()}
    assert len(parts) == len(whole) == 62
    assert all(math.isclose(parts[i].score, whole[i].score, rel_tol=1e-9) and parts[i][:-1] == whole[i][:-1] for i in whole)
    sent = [part.segments.nbytes for part in model.filter.parts()]
    assert len(sent) > 2 and max(sent) <= 6000


def test_only_texts_with_new_words_are_spelt(monkeypatch):
    texts = pa.array(["known new", None, "known", "", "new known newer"])
    letters = -np.arange(1.0, 258.0)
    tokens, first = ngram_lm.token_hashes(texts)
    new = ~np.isin(tokens, ngram_lm.token_hashes(pa.array(["known"]))[0])
    want = np.add.reduceat(np.where(new, ngram_lm.spellings(texts, letters), 0.0), first[:-1])
    asked, spellings = [], ngram_lm.spellings
    monkeypatch.setattr(ngram_lm, "spellings", lambda some, of: asked.extend(some.to_pylist()) or spellings(some, of))
    assert np.allclose(ngram_lm.spelt_sums(texts, first, new, letters), want) and want[0] < 0 and want[2] == 0
    assert asked == ["known new", "new known newer"]
    assert not ngram_lm.spelt_sums(texts, first, np.zeros(len(tokens), bool), letters).any() and len(asked) == 2


def test_an_absent_entry_is_given_up_at_its_first_missing_bit(monkeypatch):
    """An empty filter has no bit of any item, so only the first is asked for."""
    asked, entry_bit = [], ngram_lm.entry_bit
    monkeypatch.setattr(ngram_lm, "entry_bit", lambda items, *of: asked.append(len(items)) or entry_bit(items, *of))
    held = ngram_lm.CountFilter(np.zeros((256, 64), np.uint8), 0, 256, top=2)
    assert not held.levels(np.arange(100, dtype=np.uint64)).any()
    assert sum(asked) == 100
