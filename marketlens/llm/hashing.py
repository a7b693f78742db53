"""64-bit hashes of many byte spans at once, for words, shingles and tokenizer chunks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> _U64(shift)
        values *= _U64(factor)
    return values ^ (values >> _U64(31))


_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * _U64(_BASE))
_powers = {1: np.ones(1, dtype=np.uint64), -1: np.ones(1, dtype=np.uint64)}


def _power_table(sign: int, n: int) -> np.ndarray:
    """The first n powers of the base (sign 1) or of its inverse modulo 2**64 (sign -1)."""
    if len(_powers[sign]) < n:
        factors = np.full(n, pow(_BASE, sign, 1 << 64), dtype=np.uint64)
        factors[0] = 1
        _powers[sign] = np.cumprod(factors)
    return _powers[sign]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 19) -> np.ndarray:
    """A hash of ``data[start:end]`` for each span; equal bytes give equal hashes anywhere.

    Spans must be in order and not overlap. The polynomial sum runs over ``block`` bytes at a
    time, so memory doesn't grow with the input, except where a single span is longer.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, low + block, side="right")))
        size = int(ends[to - 1]) - low
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_SYMBOLS[data[low : low + size]] * _power_table(1, max(size, block))[:size], out=sums[1:])
        first, last = starts[at:to] - low, ends[at:to] - low
        hashes = (sums[last] - sums[first]) * _power_table(-1, max(size + 1, block + 1))[first]
        out[at:to] = mix(hashes + (last - first).astype(np.uint64))
        at = to
    return out


def flat_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each row starts (one more entry: the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


LOWER = np.arange(256, dtype=np.uint8)  # A-Z to a-z
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in the bytes of :func:`flat_text`; a word never spans two rows."""
    space = separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # between rows
    edge[offsets] = True
    before, after = np.ones(len(data), dtype=bool), np.ones(len(data), dtype=bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    starts = np.flatnonzero(~space & (before | edge[:-1]))
    return starts, np.flatnonzero(~space & (after | edge[1:])) + 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words of each row, A-Z lower-cased, and where each row's words start."""
    data, offsets = flat_text(texts)
    starts, ends = word_spans(data, offsets)
    return span_hashes(LOWER[data], starts, ends), np.searchsorted(starts, offsets)
