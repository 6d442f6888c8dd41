"""Words and fingerprints of whole texts, computed with numpy over the bytes of Arrow string columns.

Texts are taken as UTF-8 bytes, so a word class is a table of 256 flags: every
class used here either contains all bytes above 127 or none. Fingerprints are
polynomials over 64-bit integers that wrap around, with a random 64-bit value
per byte and a final mix; any substring's fingerprint comes from two prefix
sums, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in pieces of about this many bytes; a longer single text forms its own piece.
PIECE_BYTES = 1 << 20

_SPACES = [0x20, *range(0x09, 0x0E)]
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[_SPACES] = False
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the polynomial's base and of its inverse; kept for the usual piece size."""
    if len(_powers.get("up", ())) < n:
        size = max(n, PIECE_BYTES + (PIECE_BYTES >> 1))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _powers[name] = np.multiply.accumulate(p)
    up, down = _powers["up"][:n], _powers["down"][:n]
    if n > 8 * PIECE_BYTES:
        _powers.clear()
    return up, down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def pieces(batch: pa.RecordBatch, column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have at most ``limit`` bytes together, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row's begin and end; a null row has none."""
    kind = pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else pa.large_string()
    column = pc.fill_null(column.cast(kind), b"" if kind == pa.large_binary() else "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data))[0], out=sums[1:])
    return sums


class Words:
    """The words of each row: where they start and end, and how many each row has before it."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, letters: np.ndarray, lower: bool = True):
        self.data = LOWER[data] if lower else data
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = letters[self.data]
        border = np.zeros(len(data) + 1, bool)
        border[offsets] = True
        here, before, after = inside[1:-1], inside[:-2], inside[2:]
        self.starts = np.flatnonzero(here & (~before | border[:-1]))
        self.ends = np.flatnonzero(here & (~after | border[1:])) + 1
        self.rows = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.rows)

    def fingerprints(self) -> np.ndarray:
        """One 64-bit value per word, equal for equal words."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        sums = prefix_sums(self.data)
        return mix((sums[self.ends] - sums[self.starts]) * powers(len(self.data))[1][self.starts])

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct k-word shingles of each row as sorted fingerprints, and each row's range among them.

    A row with fewer than k words has its whole sequence as one shingle; a row without words has none.
    """
    w = np.concatenate([words.fingerprints(), np.zeros(k, np.uint64)])
    n, counts = len(words.starts), words.counts
    factors = mix(np.arange(1, k + 1, dtype=np.uint64)) | np.uint64(1)
    whole = np.zeros(n, np.uint64)
    for i in range(k):
        whole += w[i:n + i] * factors[i]
    row = words.row_of_word()
    left = words.rows[1:][row] - np.arange(n)
    keep = left >= k
    for r in np.flatnonzero((counts > 0) & (counts < k)):
        a, b = words.rows[r], words.rows[r + 1]
        whole[a] = np.sum(w[a:b] * factors[:b - a], dtype=np.uint64) + np.uint64(b - a)
        keep[a] = True
    values, row = mix(whole[keep]), row[keep]
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[fresh], np.searchsorted(row[fresh], np.arange(len(counts) + 1))
