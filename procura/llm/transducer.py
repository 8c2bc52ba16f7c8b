"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The model compiles to a transducer that reads characters and writes pieces:
blanks become the mark U+2581, every piece of the vocabulary is an arc, and a
character without a piece goes through arcs for its bytes.  Composed with a
word it is a lattice, and the encoding is its path of least weight.

A byte-pair model adds one thing.  It builds pieces by merging, so two pieces
may stand side by side only if merging both of them together gives them back;
other pairs weigh infinitely much.  With that the least path is the sequence
that merging the whole word would give.

No piece reaches over a blank after a letter, so words are encoded by
themselves, each distinct one once per Python worker.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.text import slices
from procura.llm.tokens import ColumnEncoder

MARK = "▁"


def read_model(path: str | None = None) -> dict:
    """Pieces and scores of a SentencePiece model file, by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {"pieces": {model.id_to_piece(i): i for i in plain}, "scores": {model.id_to_piece(i): model.get_score(i) for i in plain},
            "bytes": [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "size": len(ids)}


class Transducer:
    """Encodes words with a model from ``read_model``."""

    def __init__(self, model: dict):
        self.pieces, self.bytes = model["pieces"], model["bytes"]
        self.ranks = {piece: -score for piece, score in model["scores"].items()}  # merges of lower rank come first
        self.parts, self.pairs = {}, {}
        self.arcs = ahocorasick.Automaton()  # finds all pieces in a word, by where they end
        for piece in self.pieces:
            self.arcs.add_word(piece, piece)
        self.arcs.make_automaton()

    def _parts(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merging gives ``piece``, or None if merging never makes it."""
        if piece not in self.parts:
            cuts = ((piece[:k], piece[k:]) for k in range(1, len(piece)))
            self.parts[piece] = next((c for c in cuts if all(map(self._made, c)) and self._apart(*c, self.ranks[piece])), None)
        return self.parts[piece]

    def _made(self, piece: str) -> bool:
        return len(piece) == 1 or piece in self.ranks and self._parts(piece) is not None

    def _apart(self, a: str, b: str, limit: float = np.inf) -> bool:
        """Whether merges of a rank under ``limit`` make ``a`` and ``b`` side by side and none across their border.

        Takes the merges back, the latest first.  What then stands at the
        border was there until that merge, so one across it must come later.
        Of equal merges the left one comes first.
        """
        ranks = self.ranks
        while not ranks.get(a + b, np.inf) < limit:
            if len(a) == len(b) == 1:
                return True
            if len(b) == 1 or len(a) > 1 and ranks[a] > ranks[b]:
                limit, a = ranks[a], self._parts(a)[1]
            else:
                limit, b = ranks[b] + 0.5, self._parts(b)[0]
        return False

    def _fit(self, last: str, arc: str) -> bool:
        if len(self.pairs) > 1 << 19:
            self.pairs.clear()
        fit = self.pairs[last, arc] = self._made(arc) and (not last or self._apart(last, arc))
        return fit

    def __call__(self, word: str) -> list[int]:
        """Ids of the least path for one word with the blanks before it."""
        text, pairs = word.replace(" ", MARK), self.pairs
        # By place: the last piece of the path there.  Pairs that don't fit leave one path of finite weight to each place.
        path = [""] * (len(text) + 1)
        for last, arc in self.arcs.iter(text):
            end = last + 1
            if path[end]:
                continue
            start = end - len(arc)
            before = path[start]
            if start and not before:  # no piece ends there: the character goes by its bytes
                before = path[start] = text[start - 1]
            fit = pairs.get((before, arc))
            if self._fit(before, arc) if fit is None else fit:
                path[end] = arc
        ids, at = [], len(text)
        while at:
            piece = path[at] or text[at - 1]
            ids.append([self.pieces[piece]] if piece in self.pieces else [self.bytes[b] for b in piece.encode()])
            at -= len(piece)
        return [i for part in reversed(ids) for i in part]


def _encoder(model: dict) -> ColumnEncoder:
    """The model's encoder, kept with it: a Python worker's next tasks go on with the words it has met."""
    if "encoder" not in model:
        transducer = Transducer(model)
        model["encoder"] = ColumnEncoder(lambda words: [transducer(w) for w in words])
    return model["encoder"]


def decode(model: dict, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each begins, from their ids in a row and where each text's begin."""
    table = [b""] * model["size"]
    for piece, i in model["pieces"].items():
        table[i] = piece.replace(MARK, " ").encode()
    for b, i in enumerate(model["bytes"]):
        table[i] = bytes([b])
    widths = np.array([len(x) for x in table])
    begins, pool = np.cumsum(widths) - widths, np.frombuffer(b"".join(table), np.uint8)
    size = widths[ids]
    ends = np.cumsum(size)
    data = pool[np.arange(int(size.sum())) + np.repeat(begins[ids] - ends + size, size)]
    bounds = np.append(0, ends)[first]
    keep = np.ones(len(data), bool)
    keep[bounds[:-1][bounds[1:] > bounds[:-1]]] = False  # the blank that encoding put in front
    return data[keep], np.append(0, np.cumsum(keep))[bounds]


def _encoded(model):
    """A task's function: each text's ids, and the checksum of what they decode to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(model.value)
        for batch in slices(batches, "text"):
            text = batch.column("text")
            ids, first = encode(pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise("", text, " ")))
            data, bounds = decode(model.value, ids.astype(np.int64), first)
            sums = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(sums, pa.int64())], ["doc_id", "ids", "decoded_crc32"])
    return run


def encoded_documents(documents: DataFrame, model: dict | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded_crc32`` (checksum of the decoded text's UTF-8) for every row of ``documents``.

    Decoding gives the text back, but for U+2581 in it, which stands for a
    blank.  Null and empty texts have no ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model or read_model())
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(_encoded(shared), "doc_id long, ids array<int>, decoded_crc32 long")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each of the folder's ``documents``."""
    return encoded_documents(spark.read.parquet(f"{folder}/documents.parquet"))
