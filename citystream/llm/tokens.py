"""Token ids of whole texts, encoding each distinct word once.

A byte-level tokenizer with the usual split pattern never joins a token across a
single space between two visible characters, nor across a line break there, nor
between a letter and the mark that ends a sentence or clause. The text is cut at
those places, every distinct piece is encoded by the ``tokenizers`` library, and
the ids are put back in text order. That gives the ids of the whole text at a
fraction of its encoding time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from citystream.llm.words import hash_runs, text_groups

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Texts are encoded in groups of about this many bytes (one text at least).
GROUP_BYTES = 1 << 20
#: Distinct pieces that are remembered before the encoder starts anew.
REMEMBERED = 500_000
#: New pieces that the library encodes as one text.
TOGETHER = 500

_SPACE, _BREAK = 0x20, 0x0A
_VISIBLE = np.ones(256, dtype=bool)
_VISIBLE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
#: Lead bytes of the characters among which Unicode has further blanks.
_LEAD = np.zeros(256, dtype=bool)
_LEAD[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_VISIBLE[_LEAD] = False
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[list(b",.;:!?")] = True


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The definition of a tokenizer, as text that tasks can carry along."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts and remembers the ids of the pieces it has seen."""

    def __init__(self, definition: str):
        # Every core has a task of its own, so threads of the library would only add to the work.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.line_break = self._ids("\n")[0]
        self._forget()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def _forget(self) -> None:
        #: Sorted hashes of the known pieces, and the entry of each in ``place`` and ``length``.
        self.known = np.empty(0, dtype=np.uint64)
        self.entry = np.empty(0, dtype=np.int32)
        self.place = np.empty(0, dtype=np.int64)
        self.length = np.empty(0, dtype=np.int32)
        self.ids = np.empty(0, dtype=np.uint32)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each piece, and the ids of all.

        Pieces without blanks, but for a space in front, are encoded many at a time
        with line breaks between them, each of which is a token by itself.
        """
        plain = np.fromiter((piece.split() == [piece.removeprefix(" ")] for piece in pieces), dtype=bool, count=len(pieces))
        lines = [pieces[i] for i in np.flatnonzero(plain)]
        found = [self._ids("\n".join(lines[i : i + TOGETHER]) + "\n") for i in range(0, len(lines), TOGETHER)]
        ids = np.concatenate(found) if found else np.empty(0, dtype=np.uint32)
        breaks = ids == self.line_break
        length = np.zeros(len(pieces), dtype=np.int32)
        length[plain] = np.diff(np.flatnonzero(breaks), prepend=-1) - 1
        ids = ids[~breaks]
        if plain.all():
            return length, ids
        others = {int(i): self._ids(pieces[i]) for i in np.flatnonzero(~plain)}
        before = np.cumsum(length)
        length[list(others)] = [len(own) for own in others.values()]
        at = np.repeat(before[list(others)], length[list(others)])
        return length, np.insert(ids, at, np.concatenate(list(others.values())))

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        length, ids = self._encode_pieces(pieces)
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, at, hashes[order])
        self.entry = np.insert(self.entry, at, len(self.length) + order)
        self.place = np.concatenate([self.place, len(self.ids) + np.cumsum(length, dtype=np.int64) - length])
        self.length = np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, ids])

    def _group(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each text of a group; text i is ``data[offsets[i]:offsets[i + 1]]``."""
        starts = _cuts(data, offsets)
        ends = np.append(starts[1:], len(data))
        coded = pa.array(hash_runs(data, starts, ends)).dictionary_encode()
        codes, distinct = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        known = np.append(self.known, np.uint64(0))[at] == distinct
        known &= at < len(self.known)
        entry = np.empty(len(distinct), dtype=np.int64)
        entry[known] = self.entry[at[known]]
        new = np.flatnonzero(~known)
        if len(new):
            entry[new] = np.arange(len(new)) + len(self.length)
            first = np.empty(len(distinct), dtype=np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        entry = entry[codes]
        length = self.length[entry]
        total = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(self.place[entry] - total[:-1], length) + np.arange(total[-1])]
        bounds = total[np.searchsorted(starts, offsets)]
        for i in range(len(offsets) - 1):
            yield ids[bounds[i] : bounds[i + 1]]

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text of a column, as unsigned 32-bit integers; none for null."""
        for _, data, offsets in text_groups(column, GROUP_BYTES):
            yield from self._group(data, offsets)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """One encoder for all tasks that a process runs, so that later ones know the pieces of earlier ones."""
    return Encoder(definition)


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a piece starts: at each text, and around single blanks between visible characters, and at marks after letters."""
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    if len(data) > 2:
        near = _VISIBLE[data]
        before = near.copy()
        before[2:] &= near[:-2] | ~_LEAD[data[:-2]]
        before[3:] &= ~_LEAD[data[:-3]]
        middle = data[1:-1]
        single = before[:-2] & near[2:] & ((middle == _SPACE) | (middle == _BREAK))
        cut[1:-2] |= single
        cut[2:-1] |= single & (middle == _BREAK)
        cut[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    return np.flatnonzero(cut[:-1])
