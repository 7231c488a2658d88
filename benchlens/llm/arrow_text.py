"""Words of Arrow text columns as numpy arrays.

Tasks receive texts as Arrow batches. Instead of looping over words in Python,
these helpers work on the UTF-8 buffer of a batch: they find word boundaries,
hash every word to 64 bits and count or look up distinct words only.

A word is a maximal run of bytes other than blank, tab, newline, vertical tab,
form feed and carriage return. Two different words share a 64-bit hash with a
probability of about 2^-62. A word's hash is a polynomial in its bytes, which long
words of a regular make-up could share; longer words are therefore hashed in parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; one longer text is still handled whole.
SLICE_BYTES = 1 << 18
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
#: ASCII characters that never belong to one token with a letter beside them (an apostrophe and a bar may).
LONER = np.zeros(256, dtype=bool)
LONER[[b for b in range(0x21, 0x7F) if not LETTER[b] and chr(b) not in "'|"]] = True
LOWER_A_Z = np.arange(256, dtype=np.uint8)
LOWER_A_Z[ord("A"): ord("Z") + 1] += 32
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 2**64)
#: Longest part of a word that is hashed as one polynomial.
PART_BYTES = 32


class Words(NamedTuple):
    """Words of several texts: word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` owns words ``first[t]:first[t + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into ``(first row, bytes, offsets)`` of about ``SLICE_BYTES``; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row]: offsets[stop]], offsets[row: stop + 1] - offsets[row]
        row = stop


def text_pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Like ``text_slices``, but longer texts come in several pieces, cut at blanks."""
    for row, data, offsets in text_slices(column):
        start = 0
        while len(offsets) == 2 and len(data) - start > SLICE_BYTES:
            blanks = np.flatnonzero(data[start + SLICE_BYTES // 2: start + SLICE_BYTES] == 0x20)
            stop = start + (SLICE_BYTES // 2 + int(blanks[-1]) + 1 if len(blanks) else 0)
            if stop == start:
                rest = np.flatnonzero(data[start + SLICE_BYTES:] == 0x20)
                stop = start + SLICE_BYTES + int(rest[0]) + 1 if len(rest) else len(data)
            yield row, data[start:stop], np.array([0, stop - start])
            start = stop
        yield row, data[start:], offsets - np.minimum(offsets, start)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_powers = {BASE: np.ones(1, dtype=np.uint64), INVERSE_BASE: np.ones(1, dtype=np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2^64, kept between calls up to one slice's length."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 2**64))])
    if len(known) <= 2 * SLICE_BYTES:
        _powers[base] = known
    return known[:n]


def find_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, part_letters: bool = False) -> Words:
    """Boundaries and hashes of all words.

    ``fold_case`` hashes A-Z as a-z. ``part_letters`` also cuts words where a
    letter meets punctuation or a digit, so that fewer distinct ones remain.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64))
    inside = ~SEPARATOR[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    if part_letters:
        letter, loner = LETTER[data], LONER[data]
        cut[1:-1] |= (letter[:-1] & loner[1:]) | (loner[:-1] & letter[1:])
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    finishes[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    values = BYTE_VALUES[LOWER_A_Z] if fold_case else BYTE_VALUES
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values[data] * powers(BASE, n), out=sums[1:])
    back = powers(INVERSE_BASE, n)
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    long = np.flatnonzero(ends - starts > PART_BYTES)
    if len(long):
        parts = -(-(ends - starts)[long] // PART_BYTES)
        place = ranges(np.zeros(len(long), dtype=np.int64), parts)
        begin = np.repeat(starts[long], parts) + PART_BYTES * place
        end = np.minimum(begin + PART_BYTES, np.repeat(ends[long], parts))
        own = mix((sums[end] - sums[begin]) * back[begin])
        hashes[long] = mix(np.add.reduceat(mix(own + place.astype(np.uint64)), np.cumsum(parts) - parts))
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated ``starts[i] .. starts[i] + lengths[i] - 1``."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


class WordCoder:
    """Turns texts into token ids by coding each distinct word once and remembering it.

    ``encode`` maps a list of words to a list of id lists. It must lower-case
    words and part letters from punctuation, as word-level tokenizers do: then
    the ids of a text are those of its words in order. Special tokens are
    spelled ``<|...|>``; only there does case matter.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], remembered: int = 250_000):
        self.encode, self.remembered, self.known = encode, remembered, {}

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids as one array, and where each text's ids start (with the end)."""
        raw = data.tobytes()
        if b"<|" not in raw:
            data = LOWER_A_Z[data]
            raw = data.tobytes()
        words = find_words(data, offsets, part_letters=True)
        if not len(words.starts):
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        _, sample, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        distinct = [raw[a:b] for a, b in zip(words.starts[sample].tolist(), words.ends[sample].tolist())]
        if len(self.known) > self.remembered:
            self.known = {}
        new = [w for w in distinct if w not in self.known]
        for word, ids in zip(new, self.encode([w.decode("utf-8", "replace") for w in new])):
            self.known[word] = np.asarray(ids, dtype="<i4").tobytes()
        coded = [self.known[w] for w in distinct]
        lengths = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded)) // 4
        flat = np.frombuffer(b"".join(coded), dtype="<i4")
        starts = np.cumsum(lengths) - lengths
        ends = np.concatenate([[0], np.cumsum(lengths[which])])
        return flat[ranges(starts[which], lengths[which])], ends[words.first]


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
