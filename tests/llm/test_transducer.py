"""Piece ids against the SentencePiece library, and exact round trips."""

import os
import random
import zlib

import sentencepiece

from procura.llm import transducer


def test_ids_and_round_trip(spark, sf_small):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rnd = random.Random(12)
    parts = [" ", "  ", "\n", "\t", "the", "Wörter", "ing", "é", "日本", "😀", "ation", "123", "...", "un", "e", "s", "r", "\x00", "A"]
    texts = [None, "", " "] + ["".join(rnd.choices(parts, k=rnd.randint(1, 15))) for _ in range(2000)]
    texts += [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    got = transducer.encoded_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.decoded_crc32 == zlib.crc32(text.encode())
        assert r.ids == model.encode(text), text[:80]
