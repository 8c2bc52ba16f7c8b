"""Token ids of whole text columns, each distinct word encoded once per task.

A byte-level tokenizer never joins a word with the white space after it, so a
text's ids are the ids of its pieces in a row, a piece being a word with the
white space before it.  Texts repeat their words; a task keeps the ids of the
pieces it has met and looks up the rest of the column with numpy.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from procura.llm.text import SPACE_BYTES, Words, span_hashes

#: Distinct pieces kept at a time; beyond that, the memory starts afresh.
REMEMBERED = 1 << 20


class Memory:
    """Sequences of numbers by 64-bit hash, made on demand."""

    def __init__(self):
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.pool, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def look_up(self, hashes: np.ndarray, make: Callable) -> tuple[np.ndarray, np.ndarray]:
        """The sequences of all ``hashes`` in a row, and the length of each.

        ``make`` gets places in ``hashes`` and returns the same for these.
        """
        if len(self.keys) > REMEMBERED:
            self.__init__()
        distinct, place, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        old = at < len(self.keys)
        new[old] = self.keys[at[old]] != distinct[old]
        if new.any():
            flat, sizes = make(place[new])
            rows = np.arange(len(sizes)) + len(self.ends) - 1
            self.pool = np.concatenate((self.pool, flat))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))
            self.keys, self.rows = np.insert(self.keys, at[new], distinct[new]), np.insert(self.rows, at[new], rows)
            at = np.searchsorted(self.keys, distinct)
        row = self.rows[at][back]
        begin, length = self.ends[row], self.ends[row + 1] - self.ends[row]
        total = np.cumsum(length)
        return self.pool[np.arange(total[-1] if len(total) else 0) + np.repeat(begin - total + length, length)], length


def _wide_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the text before each of ``ends`` closes with white space other than that between words."""
    last = [data[np.maximum(ends - k, 0)] for k in (1, 2, 3)]
    # UTF-8 of the white space beyond ASCII: 0085 00A0 1680 2000-200A 2028 2029 202F 205F 3000.
    wide = (last[1] == 0xC2) & np.isin(last[0], (0x85, 0xA0)) | (last[2] == 0xE1) & (last[1] == 0x9A) & (last[0] == 0x80)
    wide |= (last[2] == 0xE2) & (last[1] == 0x80) & ((last[0] <= 0x8A) | np.isin(last[0], (0xA8, 0xA9, 0xAF)))
    wide |= (last[2] == 0xE2) & (last[1] == 0x81) & (last[0] == 0x9F) | (last[2] == 0xE3) & (last[1] == 0x80) & (last[0] == 0x80)
    return wide | (last[0] >= 0x1C) & (last[0] <= 0x1F)


def pieces(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every piece, and where each text's pieces begin (one more at the end).

    A piece is a word with the white space before it, or what white space a
    text ends with.  A word that ends in white space beyond ASCII stays with
    the next one, since the two white spaces may make one token.
    """
    data, offsets = words.data, words.offsets
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    ends = words.ends
    wide = _wide_space(data, ends)
    cuts = ends[~wide]
    owner = doc[~wide]
    # A text's end is a cut as well, unless one is there or the text is empty.
    tail = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(tail, owner, cuts)
    rest = np.flatnonzero((tail < offsets[1:]) & (offsets[1:] > offsets[:-1]))
    cuts = np.sort(np.concatenate((cuts, offsets[1:][rest])))
    first = np.searchsorted(cuts, offsets, "right")
    starts = np.concatenate(([0], cuts[:-1])) if len(cuts) else cuts
    return starts, cuts, first


class ColumnEncoder:
    """Encodes text columns.

    ``encode`` takes a list of strings and returns the ids of each.  ``widths``
    has the number of bytes that each id stands for; with it, new pieces are
    encoded as one text and told apart by their bytes, which is quicker.
    """

    def __init__(self, encode: Callable[[list[str]], list], widths: np.ndarray | None = None):
        self.encode, self.widths, self.memory = encode, widths, Memory()

    def _joined(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self.encode([b"".join(parts).decode()])[0], np.uint32)
        ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum([len(x) for x in parts])) + 1
        return ids, np.diff(ends, prepend=0)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin (one more at the end)."""
        words = Words(column)
        starts, ends, first = pieces(words)
        space, data = np.isin(np.arange(256), SPACE_BYTES), words.data.tobytes()

        def make(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            a, b = starts[places], ends[places]
            # Pieces from white space to a word's end can follow each other; those at a text's ends may not.
            inner = space[words.data[a]] & ~space[words.data[b - 1]] & ~_wide_space(words.data, b)
            inner &= self.widths is not None
            parts = [data[x:y] for x, y in zip(a.tolist(), b.tolist())]
            outer = self.encode([parts[i].decode() for i in np.flatnonzero(~inner)])
            sizes = np.empty(len(places), np.int64)
            sizes[~inner] = [len(x) for x in outer]
            flat = np.zeros(0, np.uint32)
            if inner.any():
                flat, sizes[inner] = self._joined([parts[i] for i in np.flatnonzero(inner)])
            out, inside = np.empty(int(sizes.sum()), np.uint32), np.repeat(inner, sizes)
            out[inside], out[~inside] = flat, [x for ids in outer for x in ids]
            return out, sizes

        ids, lengths = self.memory.look_up(span_hashes(words.data, starts, ends), make)
        return ids, np.concatenate(([0], np.cumsum(lengths)))[first]


def json_tokenizer(definition: str) -> ColumnEncoder:
    """A column encoder from a byte-level tokenizer's JSON definition."""
    import os
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    widths = np.zeros(tokenizer.get_vocab_size() + 1, np.int64)
    for token, i in tokenizer.get_vocab().items():  # a byte-level token has a character for each byte
        widths[i] = len(token)
    return ColumnEncoder(lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], widths)
