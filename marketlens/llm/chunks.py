"""Encode whole batches of text, looking up the ids of chunks that a worker has seen before.

Subword tokenizers split a text into words and marks first and never merge across those cuts, so
a text cut at some of the same places encodes to its chunks' ids, end to end. Text is cut

- after a letter that an ASCII character other than a letter follows,
- before a run of spaces and line breaks,
- between a single line break and an ASCII letter.

Chunks are found, hashed and looked up for a whole batch at once. Only new chunks go to the
tokenizer. A text with a chunk where these cuts aren't proven (other white space) is encoded
whole. Chunks are told apart by 64-bit hashes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.llm.hashing import flat_text, span_hashes

OTHER_SPACE = re.compile(r"[^\S \n]")

_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True
_ASCII_OTHER = ~_ASCII_LETTER
_ASCII_OTHER[128:] = False
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[10, 32]] = True
_LATIN_LEAD = np.zeros(256, dtype=bool)  # first bytes of U+00C0 to U+023F
_LATIN_LEAD[0xC3:0xC9] = True


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks start in UTF-8 bytes; ``offsets`` are where the rows start, and the end."""
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    blank, letter = _BLANK[data], _ASCII_LETTER[data]
    latin = (data[1:] >= 0x80) & (data[1:] < 0xC0) & _LATIN_LEAD[data[:-1]]
    latin &= ~((data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7)))  # multiplication and division signs
    ends_letter = letter.copy()
    ends_letter[1:] |= latin
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = (ends_letter[:-1] & _ASCII_OTHER[data[1:]]) | (blank[1:] & ~blank[:-1])
    cut[2:-1] |= (data[1:-1] == 10) & letter[2:] & ~blank[:-2]
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class ChunkTable:
    """Values of chunks in one long array, found by hash; at most ``limit`` chunks are held.

    A full table keeps its earlier half: frequent chunks are met early.
    """

    SLOTS = 1 << 21

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray | None]], limit: int = 600_000):
        self.encode, self.limit = encode, limit
        self._fill(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint32))

    def _fill(self, hashes: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> None:
        self.hashes, self.lengths, self.values = hashes, lengths, values
        self.starts = np.cumsum(np.abs(lengths)) - np.abs(lengths)
        slots = (hashes >> np.uint64(43)).astype(np.int64)
        self.slot = np.full(self.SLOTS, -1, dtype=np.int32)
        self.slot[slots[::-1]] = np.arange(len(hashes), dtype=np.int32)[::-1]  # the earliest chunk of a slot wins
        crowded = np.flatnonzero(self.slot[slots] != np.arange(len(hashes)))
        self.crowded = dict(zip(hashes[crowded].tolist(), crowded.tolist(), strict=True))

    def find(self, hashes: np.ndarray, text_of: Callable[[int], str]) -> np.ndarray:
        """The entry of each hash; ``text_of`` gives the chunk at an index, for those not held yet."""
        if len(self.hashes) > self.limit:
            half = self.limit // 2
            self._fill(self.hashes[:half], self.lengths[:half], self.values[: self.starts[half]])
        entries = self.slot[(hashes >> np.uint64(43)).astype(np.int64)].astype(np.int64)
        held = self.hashes[entries] == hashes if len(self.hashes) else np.zeros(len(hashes), dtype=bool)
        rest = np.flatnonzero(~held | (entries < 0))
        if not len(rest):
            return entries
        keys, first, back = np.unique(hashes[rest], return_index=True, return_inverse=True)
        found = np.array([self.crowded.get(k, -1) for k in keys.tolist()], dtype=np.int64)
        new = np.flatnonzero(found < 0)
        new = new[np.argsort(first[new])]
        if len(new):
            values = self.encode([text_of(i) for i in rest[first[new]].tolist()])
            found[new] = len(self.hashes) + np.arange(len(new))
            lengths = np.array([-1 if v is None else len(v) for v in values], dtype=np.int64)
            held_values = [np.zeros(1, np.uint32) if v is None else v for v in values]
            self._add(keys[new], lengths, np.concatenate(held_values).astype(np.uint32))
        entries[rest] = found[back]
        return entries

    def _add(self, hashes: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> None:
        at = len(self.hashes)
        sizes = np.abs(lengths)
        self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(sizes) - sizes])
        self.hashes = np.concatenate([self.hashes, hashes])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.values = np.concatenate([self.values, values])
        slots = (hashes >> np.uint64(43)).astype(np.int64)
        free = self.slot[slots] < 0
        index = np.arange(at, at + len(hashes), dtype=np.int32)
        self.slot[slots[free][::-1]] = index[free][::-1]
        crowded = np.flatnonzero(self.slot[slots] != index)
        self.crowded.update(zip(hashes[crowded].tolist(), (at + crowded).tolist(), strict=True))

    def gather(self, entries: np.ndarray) -> np.ndarray:
        """The values of the entries, end to end."""
        lengths = np.abs(self.lengths[entries])
        ends = np.cumsum(lengths)
        shift = np.repeat(self.starts[entries] - ends + lengths, lengths)
        return self.values[shift + np.arange(len(shift))]


class BatchEncoder:
    """Token ids of whole texts, a batch at a time.

    ``encode`` turns a list of texts into arrays of ids; ``provable`` tells whether the cuts above
    hold around a chunk. Texts with one of the ``unbroken`` strings, in either case, are encoded whole.
    """

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], provable: Callable[[str], bool], unbroken: Sequence[str] = ()):
        self.encode_texts, self.unbroken = encode, unbroken
        self.table = ChunkTable(
            lambda chunks: [v if provable(c) else None for c, v in zip(chunks, encode(chunks), strict=True)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end (unsigned 32-bit), and where each row's ids start, with the end."""
        data, offsets = flat_text(texts)
        starts = chunk_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        raw = data.tobytes()

        def chunk(i: int) -> str:
            return raw[starts[i] : ends[i]].decode("utf-8")

        entries = self.table.find(span_hashes(data, starts, ends), chunk)
        ids = self.table.gather(entries)
        lengths = self.table.lengths[entries]
        chunk_of_row = np.searchsorted(starts, offsets)
        bounds = np.concatenate([[0], np.cumsum(np.abs(lengths))])[chunk_of_row]
        unbroken = [pc.match_substring(texts, s, ignore_case=True).fill_null(False).to_numpy(zero_copy_only=False) for s in self.unbroken]
        whole = np.flatnonzero(np.any(unbroken, axis=0)) if unbroken else np.zeros(0, dtype=np.int64)
        if (lengths < 0).any() or len(whole):
            rows = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            whole = np.union1d(whole, np.searchsorted(chunk_of_row, np.flatnonzero(lengths < 0), side="right") - 1)
            for row, own in zip(whole, self.encode_texts([texts[int(r)].as_py() for r in whole]), strict=True):
                rows[row] = own
            ids = np.concatenate(rows).astype(np.uint32)
            bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
        return ids, bounds


_encoders: dict[tuple[str, bool], BatchEncoder] = {}


def text_encoder(path: str, special: bool = True) -> BatchEncoder:
    """The worker's encoder for a ``tokenizers`` file; it keeps its table from task to task.

    Strings of special tokens inside a text become those tokens, as the library has it, or ordinary text
    if ``special`` is false. No tokens are added.
    """
    if (path, special) not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = not special
        unbroken = [t.content for t in tokenizer.get_added_tokens_decoder().values()] if special else []

        def encode(texts: list[str]) -> list[np.ndarray]:
            encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
            return [np.array(e.ids, dtype=np.uint32) for e in encoded]

        _encoders[path, special] = BatchEncoder(encode, lambda chunk: not OTHER_SPACE.search(chunk), unbroken)
    return _encoders[path, special]
