"""Token ids of whole texts under a byte-level BPE vocabulary file.

The file is one that the ``tokenizers`` library reads; the ids are the same. Encoding runs
in tiktoken, about four times as fast, with that file's vocabulary.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crawlspan.llm.words import blocks

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts with a longer run without a space, or of spaces, go to the tokenizers library: tiktoken's matching has a depth limit.
_LONG_RUN = 50_000

PIECES = "piece int, start long, length long, ids binary, part int, nth long"


@cache
def encoder(path: str):
    """A function from a text to its ids (numpy uint32) under the vocabulary at ``path``; special tokens count as such."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # The file writes each byte as a printable character: itself where printable, else from code point 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(shown[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    fast = tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    exact = cache(lambda: Tokenizer.from_file(path))

    def encode(text: str) -> np.ndarray:
        if len(text) > _LONG_RUN and max(map(len, text.split(" "))) > _LONG_RUN or " " * _LONG_RUN in text:
            return np.array(exact().encode(text, add_special_tokens=False).ids, np.uint32)
        return fast.encode_to_numpy(text, allowed_special="all")

    return encode


def token_pieces(docs: DataFrame, path: str, capacity: int, end_id: int, text: str = "text") -> DataFrame:
    """Each document as pieces of at most ``capacity`` tokens, ``end_id`` after its last token.

    Other columns stay. A longer document is cut into full pieces, of which the first may be
    shorter. ``ids`` holds little-endian 32-bit ids; ``part`` and ``nth`` number the pieces of
    each length within each task. Null texts are empty. Store the result before using ``part``:
    a stored table holds one attempt of each task.
    """
    others = [f for f in docs.schema.fields if f.name != text]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encode = TaskContext.get().partitionId(), encoder(path)
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            kept = batch.select([f.name for f in others])
            for rows in blocks(batch.column(text)):
                made = []
                for row, value in enumerate(batch.column(text)[rows].to_pylist(), rows.start):
                    ids = np.append(encode(value or ""), np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        made.append((row, piece, a, b - a, ids[a:b].tobytes(), part, int(seen[b - a])))
                        seen[b - a] += 1
                row, *columns = zip(*made)
                types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [*kept.take(pa.array(row)).columns, *(pa.array(c, t) for c, t in zip(columns, types))],
                    [*kept.schema.names, "piece", "start", "length", "ids", "part", "nth"],
                )

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return docs.mapInArrow(cut, fields + PIECES)
