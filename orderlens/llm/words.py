"""Vectorised word splitting and hashing of text columns.

Tasks receive documents as Arrow batches.  These helpers look at the UTF-8 bytes of a run
of documents at once, so the cost for each byte stays small and no Python object is made
for a word.  A word is a run of bytes other than space and the five ASCII control spaces
(0x09 to 0x0D), or of another set of bytes that the caller names; A-Z count as a-z unless the
caller tells them apart.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Documents are looked at in runs of about this many bytes, which bounds memory.
RUN_BYTES = 2 << 20

#: An odd multiplier, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: What a byte counts as in a word: itself, or the same for A-Z and a-z.
AS_IS = np.arange(256, dtype=np.uint64) + 1
LOWER = AS_IS.copy()
LOWER[ord("A") : ord("Z") + 1] += 32
#: Bytes that belong to words: all but white space; or letters, digits and non-ASCII only.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """The words of a run of documents: ``hashes`` of all words in order, and for document
    ``i`` of the run the words ``bounds[i]`` to ``bounds[i + 1]``.  ``starts`` has the first byte of each
    word in the run, ``stems`` the hashes of the first bytes of each word, if asked for."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    stems: np.ndarray | None = None


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``n``, kept for later runs."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, RUN_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


def text_runs(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``RUN_BYTES`` of text each; a longer text is alone."""
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + RUN_BYTES, side="right")) - 1)
        yield first, min(last, len(texts))
        first = last


def as_text(column: pa.Array) -> pa.Array:
    """The column as large strings with null as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def hash_words(texts: pa.Array, first: int, last: int, word_bytes: np.ndarray = NOT_SPACE, stem_bytes: int = 0, letters: np.ndarray = LOWER) -> Words:
    """Hash the words of rows ``first`` to ``last``, which are runs of ``word_bytes``, and their
    first ``stem_bytes`` bytes if there are to be stems.  ``letters`` says which bytes count as equal.

    Equal words have equal hashes wherever they stand, in any batch and on any machine.
    """
    none = np.zeros(0, np.uint64)
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset + first : texts.offset + last + 1]
    size = int(ends[-1] - ends[0])
    if not size:
        return Words(none, np.zeros(last - first + 1, np.int64), np.zeros(0, np.int64), none)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8, count=size, offset=int(ends[0]))
    inside = word_bytes[data]
    edge = np.empty(size, dtype=bool)  # a word begins here
    edge[0] = inside[0]
    np.greater(inside[1:], inside[:-1], out=edge[1:])
    texts_begin = (ends[:-1] - ends[0])[np.diff(ends) > 0]
    edge[texts_begin] = inside[texts_begin]
    starts = np.flatnonzero(edge)
    bounds = np.searchsorted(starts, ends - ends[0])
    if not len(starts):
        return Words(none, bounds, starts, none)
    values = letters[data]
    values *= powers(BASE, size)
    values[~inside] = 0
    to_start = powers(INVERSE, size)[starts]
    words = Words(mix(np.add.reduceat(values, starts) * to_start), bounds, starts)
    if stem_bytes:
        cuts = np.stack([starts, np.minimum(starts + stem_bytes, np.append(starts[1:], size))], axis=1)
        words.stems = mix(np.add.reduceat(np.append(values, np.uint64(0)), cuts.reshape(-1))[::2] * to_start)
    return words


def row_of(bounds: np.ndarray) -> np.ndarray:
    """For each word the document of the run that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Rabin-Karp fingerprints of every ``n`` consecutive words, also of those that cross documents."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    if n == 1:
        return mix(hashes)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, len(hashes)), out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * powers(INVERSE, len(hashes) - n + 1))
