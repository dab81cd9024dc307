"""Token ids of whole Arrow slices, encoding each distinct word once per worker.

Byte-level BPE never merges across the start of a word with its leading space,
nor from a letter to a punctuation mark, so texts can be cut there, and most
pieces have been seen before.  Texts with white space beyond ASCII, or with an
added token such as an end-of-text mark, are cut elsewhere by the tokenizer and
are encoded whole.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripwise.llm.hashing import RangeHash, byte_values, ranges, words

#: White space outside ASCII, and the control characters that some engines count as such.
_RARE_SPACE = "[\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
#: Pieces remembered before the memory starts afresh.
MOST_PIECES = 250_000
#: Bytes that byte-level BPE shows as themselves; it numbers the others from 256 on.
_SHOWN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = [byte for byte in range(256) if byte not in _SHOWN]
_BYTE_SIGNS = {byte: byte if byte in _SHOWN else 256 + _HIDDEN.index(byte) for byte in range(256)}
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[0x21:0x7F] = ~_LETTER[0x21:0x7F]


class PieceEncoder:
    """A byte-level BPE tokenizer file with a memory of encoded pieces."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        added = (re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values())
        self._cut_elsewhere = "|".join([_RARE_SPACE, *added])
        self.id_type = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        """Begin with no piece: sorted hashes, each with where its ids begin in ``_ids`` and how many they are."""
        self._hashes, self._ids = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint32)
        self._begins, self._sizes = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each piece; a piece of letters alone needs no further cutting, so the model takes it as it is."""
        merge, found, odd = self._tokenizer.model.tokenize, [], []
        for k, piece in enumerate(pieces):
            if piece.removeprefix(b" ").decode().isalpha():
                found.append([token.id for token in merge(piece.decode("latin-1").translate(_BYTE_SIGNS))])
            else:
                found.append([])
                odd.append(k)
        for k, ids in zip(odd, self._encode([pieces[k].decode() for k in odd])):
            found[k] = ids
        return found

    def _learn(self, hashes: np.ndarray, places: np.ndarray, pieces: list[bytes]) -> None:
        """Remember new pieces; ``places`` say where their sorted hashes belong among the known ones."""
        encoded = self._encode_pieces(pieces)
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        new = np.fromiter(chain.from_iterable(encoded), dtype=np.uint32, count=int(sizes.sum()))
        self._hashes = np.insert(self._hashes, places, hashes)
        self._begins = np.insert(self._begins, places, len(self._ids) + np.cumsum(sizes) - sizes)
        self._sizes = np.insert(self._sizes, places, sizes)
        self._ids = np.append(self._ids, new)

    def encode(self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice end to end, and each text's first position among them."""
        starts, ends, _ = words(data, offsets)
        # white space gives its last byte to the word after it, which keeps it if it is a space
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[offsets] = True
        inner = starts[~cut[starts]]
        cut[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        cut[ends] = cut[inner - 1] = True
        cut[inner[data[inner - 1] != 0x20]] = True
        cuts = np.flatnonzero(cut)
        begin, end = cuts[:-1], cuts[1:]
        hashes = RangeHash(byte_values(data))(begin, end)
        distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._hashes) + len(distinct) > MOST_PIECES:
            self._forget()
        places = np.searchsorted(self._hashes, distinct)
        new = np.flatnonzero(np.searchsorted(self._hashes, distinct, side="right") == places)
        if len(new):
            pieces = [data[a:b].tobytes() for a, b in zip(begin[sample[new]].tolist(), end[sample[new]].tolist())]
            self._learn(distinct[new], places[new], pieces)
            places = np.searchsorted(self._hashes, distinct)
        sizes = self._sizes[places][which]
        ids = self._ids[ranges(self._begins[places][which], sizes)]
        bounds = np.append(0, np.cumsum(sizes))[np.searchsorted(begin, offsets)]
        return self._with_whole_texts(texts, ids, bounds)

    def _with_whole_texts(self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        whole = np.flatnonzero(np.asarray(pc.match_substring_regex(texts, self._cut_elsewhere).fill_null(False)))
        if not len(whole):
            return ids, bounds
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for k, found in zip(whole, self._encode(texts.take(pa.array(whole)).to_pylist())):
            parts[k] = np.array(found, dtype=np.uint32)
        return np.concatenate(parts), np.append(0, np.cumsum([len(x) for x in parts]))


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """One encoder per file and Python worker, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
