"""Packing: every token lies in one piece, sequences are full and even."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from memberflow.llm.packing import pack, pack_documents


@pytest.mark.parametrize("seed", range(6))
def test_pack_places_every_token_once(seed):
    rnd = np.random.default_rng(seed)
    lengths = rnd.integers(1, [2, 50, 90, 300, 64, 1000][seed], 400)
    rows = pack(lengths, 64)
    held = {}
    for doc, start, size, sequence, offset in rows.tolist():
        held.setdefault(sequence, []).append((offset, size))
        lengths[doc] -= size
        assert size > 0 and start >= 0
    assert not lengths.any()
    sizes = []
    for parts in held.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        sizes.append(at)
    assert sum(64 - s for s in sizes) < 64 and max(sizes) <= 64


def test_pieces_give_back_the_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rnd = random.Random(2)
    texts = [None, "", " ", "a", "it's 12  o'clock\n\n now \t x", "<|endoftext|> in text<|endoftext|>", "é𝒳  x", "=" * 3000]
    texts += ["".join(rnd.choice(["word", " ", "  ", "\n", "'ll", "7", "é", "!", "Z"]) for _ in range(rnd.randint(0, 4000)))
              for _ in range(40)] + [" " * 300_000 + "x", "copy " * 9000, "copy " * 9000]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = pack_documents(df.repartition(2), folder).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), dtype="<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [1], i
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    used = {}
    for r in rows:
        used[r.sequence_id] = used.get(r.sequence_id, 0) + r.length
    assert max(used.values()) <= 2048 and sum(2048 - v for v in used.values()) < 2 * 2048
    assert pack_documents(df.limit(0), folder).count() == 0
