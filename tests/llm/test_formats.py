"""Secrets, token packing, archives, code search and the pipeline."""

import io
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from crawlspan.llm import binary_codes, packing, secrets, tokens, warc
from crawlspan.llm.setup import prepare

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Credentials made up for the test.
TEXTS = [
    'é api_key = "abcd1234EFGH" and TOKEN:short', "AKIA" + "Z9" * 8, "AKIASHORT", "0123456789abcdef" * 3, None, "", "plain words",
    "password: hunter2hunter2\nsecret='x' secret=longenough1", "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1B2" * 10,
]


def test_the_trigram_index_loses_no_match():
    found = secrets.find_secrets(pa.array(TEXTS))
    for text, spans in zip(TEXTS, found):
        want = []
        for k, r in enumerate(secrets.RULES):
            for m in re.finditer(r.pattern, text or "", r.flags):
                if len(m[r.group]) >= r.least:
                    want.append((m.start(), k, m.end()))
        assert spans == [(secrets.RULES[k].kind, a, b) for a, k, b in sorted(want)]
    assert [s[0][0] if s else None for s in found] == ["assign", "access", None, "hex", None, None, None, "assign", "private_key", "code_host"]


def test_mandatory_strings():
    assert secrets.mandatory_strings(secrets.RULES[0].pattern) == {"password", "passwd", "secret", "token", "apikey", "api_key"}
    assert secrets.mandatory_strings("AKIA[A-Z0-9]+") == {"akia"}
    assert secrets.mandatory_strings("[0-9a-f]{32,}") == secrets.mandatory_strings("a|bcd") == set()


def test_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    exact, encode = Tokenizer.from_file(VOCABULARY), tokens.encoder(VOCABULARY)
    for text in ["", " a  b\n\n", "Don't é日本 12,5", "x<|endoftext|>y", "a" * 60_000, " " * 60_000, "  \x1c z"]:
        assert encode(text).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark, made_up, scratch):
    prepare(spark)
    rows = [(i, " ".join(made_up(3 + i * 7 % 150, i))) for i in range(200)] + [(None, None), (7, ""), (7, "")]
    df = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, source string")
    tokens.token_pieces(df, VOCABULARY, 64, end_id=2).write.parquet(f"{scratch}/pieces")
    got = packing.pack(spark.read.parquet(f"{scratch}/pieces"), 64).collect()
    encode, docs, sequences = tokens.encoder(VOCABULARY), {}, {}
    for r in got:
        assert len(r.ids) == 4 * r.length and r.source == "kept"
        docs.setdefault(r.doc_id, []).append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, text in rows[:200]:
        if doc != 7:
            parts = sorted(docs[doc])
            assert sum((p[2] for p in parts), []) == [*encode(text).tolist(), 2]
            assert all(len(p[2]) == 64 for p in parts[1:])
    for held in sequences.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= -(-sum(r.length for r in got) // 64) + 2


def test_archives_read_back_as_written(spark, scratch):
    prepare(spark)
    rows = [(3, "http://a.test/\r\nx", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "u", ""), (None, "n", "own"), (9, "u", "z" * 300_000), (9, "u", "z" * 300_000)]
    files = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc")
    got = warc.read_archives(files, f"{scratch}/warc").collect()
    assert sorted((str(r.page_id), r.record_type, r.refers_to) for r in got) == sorted([
        ("3", "revisit", 1), ("1", "response", None), ("2", "response", None), ("5", "revisit", 2), ("None", "response", None), ("9", "response", None), ("9", "revisit", 9),
    ])
    html = {i: (h or "").encode() for i, _, h in rows}
    for r in got:
        assert r.payload_bytes == len(html[r.page_id]) and r.payload_digest == warc.digest(html[r.page_id])
        assert r.record_type == "revisit" or (r.payload == html[r.page_id] and r.digest_ok)


def test_a_cut_off_archive_is_reported():
    whole = warc.record_bytes(1, "u", b"abc", 3, warc.digest(b"abc"), None, "2026-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(whole * 2)))) == 2
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(whole + whole[:-20])))


def test_nearest_codes_equal_a_full_search(spark):
    prepare(spark)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 40)).round(3)
    vectors[::7] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, [1.0]), (800, None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    got = binary_codes.nearest(df, df.where("vec_id % 100 = 0"), 10).collect()
    bits = vectors > 0
    for q in range(0, 700, 100):
        apart = (bits != bits[q]).sum(axis=1)
        want = sorted((int(a), i) for i, a in enumerate(apart))[:10]
        assert [(r.distance, r.neighbour_id) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)] == want
