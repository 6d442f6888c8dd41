"""SHA-256 over many messages at once, with states that can be kept and resumed.

Messages here are sequences of digests in hexadecimal. Such a digest has 64 characters, which is exactly one block of
SHA-256, so the state before any of them is eight 32-bit words. States and digests are arrays of shape (8, n).
"""

from __future__ import annotations

import numpy as np

_PRIMES = [p for p in range(2, 312) if all(p % q for q in range(2, int(p ** 0.5) + 1))]


def _fraction(root: float) -> int:
    """The first 32 bits after the point."""
    return int(root % 1 * 2**32)


#: The algorithm's constants: fractions of the square roots of 8 primes and of the cube roots of 64.
START = np.array([[_fraction(p ** 0.5)] for p in _PRIMES[:8]], np.uint32)
ROUNDS = [np.uint32(_fraction(p ** (1 / 3))) for p in _PRIMES[:64]]


def _turn(x: np.ndarray, n: int) -> np.ndarray:
    return (x >> n) | (x << (32 - n))


def absorb(state: np.ndarray, block: list[np.ndarray]) -> np.ndarray:
    """The states after one more block each, given as 16 words."""
    words = list(block)
    a, b, c, d, e, f, g, h = state
    for t in range(64):
        if t >= 16:
            x, y = words[t - 15], words[t - 2]
            words.append(words[t - 16] + (_turn(x, 7) ^ _turn(x, 18) ^ (x >> 3)) + words[t - 7] + (_turn(y, 17) ^ _turn(y, 19) ^ (y >> 10)))
        one = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + (g ^ (e & (f ^ g))) + ROUNDS[t] + words[t]
        two = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = one + two, a, b, c, d + one, e, f, g
    return state + np.stack([a, b, c, d, e, f, g, h])


def in_hex(digest: np.ndarray) -> list[np.ndarray]:
    """Digests as the 16 words of their lowercase hexadecimal text."""
    out = []
    for word in digest:
        for half in (word >> 16, word & 0xFFFF):
            digits = ((half & 0xF000) << 12) | ((half & 0xF00) << 8) | ((half & 0xF0) << 4) | (half & 0xF)
            out.append(digits + 0x30303030 + (((digits + 0x06060606) >> 4) & 0x01010101) * 39)
    return out


def finish(state: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """The digests of messages that had so many digests each."""
    none = np.zeros_like(state[0])
    return absorb(state, [none + np.uint32(1 << 31), *[none] * 14, digests.astype(np.uint32) * 512])


def from_bytes(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 8).T.astype(np.uint32)


def to_bytes(digests: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in np.ascontiguousarray(digests.T).astype(">u4")]
