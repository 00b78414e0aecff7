"""Exact counters of keys in little space, as sorted quotient filters.

A key has two halves of up to 64 bits.  An invertible permutation spreads keys
evenly, whatever their words are, so that the leading bits of a permuted key (its
quotient) need not be stored: a bitmap says how many keys each quotient has, and
only the remaining bits of each key are written out.  Nothing is lost; ``restore``
gives the key back.  Filters are sorted, so filters of the same bucket (equal first
bits) merge in one pass, and a bucket can be cut by its next bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TURNS = 4
_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _u8(value: int) -> np.uint64:
    return np.uint64(value)


def _mixed(half: np.ndarray, turn: int, width: int) -> np.ndarray:
    mixed = (half + _u8(turn + 1)) * _ODD
    return (mixed ^ mixed >> _u8(32)) * _MIX >> _u8(64 - width)


def permute(high: np.ndarray, low: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Swap and mix the halves, ``width`` bits each; every turn can be undone."""
    for turn in range(_TURNS):
        high, low = low, high ^ _mixed(low, turn, width)
    return high, low


def restore(high: np.ndarray, low: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    for turn in reversed(range(_TURNS)):
        high, low = low ^ _mixed(high, turn, width), high
    return high, low


@dataclass(frozen=True)
class Counts:
    """Permuted keys in ascending order and how often each was seen."""

    high: np.ndarray
    low: np.ndarray
    n: np.ndarray


def merged(filters: list[Counts]) -> Counts:
    """One filter with the keys of all, their counts added up."""
    high, low, n = (np.concatenate([getattr(f, part) for f in filters] or [np.zeros(0, "u8")]) for part in ("high", "low", "n"))
    order = np.lexsort((low, high))
    high, low, n = high[order], low[order], n[order]
    first = np.flatnonzero(np.concatenate(([True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])))[:len(high)])
    return Counts(high[first], low[first], np.add.reduceat(n, first) if len(first) else n)


def _layout(n: int, width: int, known: int) -> tuple[int, int, int]:
    """Bits of the quotient, bits of the high half that are left, and bits of the low half beyond whole bytes."""
    quotient = min(max(n.bit_length() - 1, 8 - known), width - known)
    return quotient, width - known - quotient, width % 8


def pack(counts: Counts, width: int, known: int) -> bytes:
    """The filter as bytes, without the first ``known`` bits, which its keys share."""
    n = len(counts.n)
    quotient, rest, odd = _layout(n, width, known)
    quotients = counts.high >> _u8(rest) & _u8((1 << quotient) - 1)
    marks = np.zeros(n + (1 << quotient), bool)
    marks[np.arange(n) + quotients.astype("i8")] = True
    joined = (counts.high & _u8((1 << rest) - 1)) << _u8(odd) | counts.low >> _u8(width - odd)
    return b"".join((
        n.to_bytes(4, "little"), np.packbits(marks).tobytes(), _short(joined, rest + odd), _short(counts.low, width - odd),
        np.minimum(counts.n, 255).astype("u1").tobytes(), counts.n[counts.n >= 255].astype("<u8").tobytes()))


def unpack(data: bytes, width: int, bucket: int, known: int) -> Counts:
    """Undo ``pack``; ``bucket`` holds the ``known`` first bits."""
    n = int.from_bytes(data[:4], "little")
    quotient, rest, odd = _layout(n, width, known)
    edges = np.cumsum([4, -(-(n + (1 << quotient)) // 8), n * -(-(rest + odd) // 8), n * ((width - odd) // 8), n]).tolist()
    marks, joined, low, small, large = (data[a:b] for a, b in zip(edges, [*edges[1:], len(data)]))
    quotients = (np.flatnonzero(np.unpackbits(np.frombuffer(marks, "u1"))) - np.arange(n)).astype("u8")
    joined = _long(joined, rest + odd, n)
    high = (_u8(bucket << quotient) | quotients) << _u8(rest) | joined >> _u8(odd)
    counted = np.frombuffer(small, "u1").astype("u8")
    counted[counted == 255] = np.frombuffer(large, "<u8")
    return Counts(high, _long(low, width - odd, n) | (joined & _u8((1 << odd) - 1)) << _u8(width - odd), counted)


def _short(values: np.ndarray, bits: int) -> bytes:
    return values.astype("<u8").view("u1").reshape(-1, 8)[:, :-(-bits // 8)].tobytes()


def _long(data: bytes, bits: int, n: int) -> np.ndarray:
    values = np.zeros((n, 8), "u1")
    values[:, :-(-bits // 8)] = np.frombuffer(data, "u1").reshape(n, -(-bits // 8))
    return values.view("<u8").ravel()


def buckets(counts: Counts, width: int, known: int, bits: int) -> list[tuple[int, bytes]]:
    """The filter cut by the ``bits`` bits after the ``known`` first: pairs of the first ``known + bits`` bits and a packed filter."""
    if not len(counts.n):
        return []
    own = counts.high >> _u8(width - known - bits)
    edges = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
    return [(int(own[a]), pack(Counts(counts.high[a:b], counts.low[a:b], counts.n[a:b]), width, known + bits)) for a, b in zip(edges, edges[1:])]
