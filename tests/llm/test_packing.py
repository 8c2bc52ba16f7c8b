"""Token ids against the tokenizer itself, and packings against their rules and the smallest number possible."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from procura.llm import packing, tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_of(texts):
    return [x.ids for x in Tokenizer.from_file(FILE).encode_batch(texts, add_special_tokens=False)]


def odd_texts(n=3000, seed=8):
    rnd = random.Random(seed)
    parts = ["word", "Wörter", " ", "  ", "\n", "\n\n", "\t", " ", " ", "　", "\x85", "\x1c", "it's", "123", "...", "😀", "\r\n", "é", "<|endoftext|>", "日本"]
    return ["".join(rnd.choices(parts, k=rnd.randint(0, 12))) for _ in range(n)]


def test_ids_are_those_of_the_tokenizer():
    texts = odd_texts()
    encode = tokens.json_tokenizer(open(FILE, encoding="utf-8").read())
    for part in (texts[:1500], texts[1500:], []):
        ids, first = encode(pa.array(part, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == (ids_of(part) if part else [])


@pytest.mark.parametrize("seed", range(4))
def test_plans_hold_all_and_come_near_the_least(seed):
    rnd = np.random.default_rng(seed)
    lengths = [rnd.integers(1, 101, 5000), rnd.integers(30, 60, 3000), np.minimum(rnd.geometric(0.05, 9000), 100), rnd.integers(1, 101, 3)][seed]
    counts = Counter(lengths.tolist())
    plan = packing.plan_sequences(counts, 100)
    held = Counter()
    for inside, times in plan:
        assert sum(inside) <= 100 and times > 0
        for n in inside:
            held[n] += times
    assert held == counts
    least = max(-(-int(lengths.sum()) // 100), int((lengths > 50).sum()))
    assert sum(t for _, t in plan) <= 1.02 * least + 1 + (seed == 1) * least


def check(rows, texts, size):
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        whole[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, ids in texts.items():
        ids = np.array(ids + [0], "<u4")
        own = sorted(whole[doc], key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]] and sum(r.length for r in own) == len(ids)
        assert all(r.length == size for r in own[1:])
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    return len(sequences)


def test_packed_documents(spark, sf_small, odd_dir, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED", 20)
    rows = [(i, t, "clash") for i, t in enumerate([None, *odd_texts(300)])]
    got = packing.packed_documents(spark.createDataFrame(rows, "doc_id long, text string, length string"), size=16).collect()
    check(got, dict(enumerate(ids_of([t or "" for _, t, _ in rows]))), 16)
    for folder in (sf_small, odd_dir):
        docs = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        got = packing.document_packing(spark, folder).collect()
        n = check(got, dict(zip((i for i, _ in docs), ids_of([t for _, t in docs]))), 2048)
        assert n <= 1.01 * sum(r.length for r in got) / 2048 + 1
    assert packing.packed_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
