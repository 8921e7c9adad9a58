"""Vectorised hashing of words, shingles and character n-grams for whole batches of texts.

All hashes are 64-bit and depend on the text alone, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Lower-cased ASCII letters, digits and all bytes of other characters; the rest of ASCII becomes a space.
_LETTERS = np.array([c if c > 127 or chr(c).isalnum() else 0x20 for c in _LOWER], np.uint8)
_BYTE_CODES = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
#: Batches are cut to about this many bytes, which bounds the memory that hashing takes beside the texts.
SLICE_BYTES = 4_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(sizes: Sequence[int], limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive runs of rows holding about ``limit`` units each; a larger row stands alone."""
    start, total = 0, 0
    for i, n in enumerate(sizes):
        if i > start and total + n > limit:
            yield slice(start, i)
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield slice(start, len(sizes))


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words start (one more entry than texts).

    Words are runs of anything but ASCII white space; A-Z count as a-z. A null text has no words.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = _LOWER[np.frombuffer(b" ".join([b"", *raw, b""]), np.uint8)]
    space = _SPACES[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    powers = np.full(len(data), _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.cumsum(_BYTE_CODES[data] * powers, dtype=np.uint64)
    back = np.full(len(data), _BASE_INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    words = mix((sums[ends - 1] - sums[starts - 1]) * back[starts])
    text_starts = np.cumsum([0, *(len(r) + 1 for r in raw)])
    return words, np.searchsorted(starts, text_starts)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, from the zeroth on."""
    up, down = np.full(length, _BASE), np.full(length, _BASE_INVERSE)
    for row in (up, down):
        row[0] = 1
        np.multiply.accumulate(row, out=row)
    return up, down


def span_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the spans that tile ``data`` (bytes), each from one of ``starts`` to the next. Equal spans hash alike anywhere."""
    up, down = _powers(1 << max(len(data), 1).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(_BYTE_CODES[data] * up[: len(data)], dtype=np.uint64))
    return mix((sums[np.append(starts[1:], len(data))] - sums[starts]) * down[starts])


def prefix_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The hash of every prefix of the runs of ``values`` (n, columns) that begin at ``starts``; columns are hashed apart."""
    up, down = (x[: len(values), None] for x in _powers(1 << max(len(values), 1).bit_length()))
    sums = np.vstack([np.zeros((1, values.shape[1]), np.uint64), np.cumsum(values * down, axis=0, dtype=np.uint64)])
    before = np.repeat(sums[starts], np.diff(np.append(starts, len(values))), 0)
    return (sums[1:] - before) * up


def continued(before: np.ndarray, after: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The prefix hashes of runs that go on from runs hashed as ``before``; ``after`` are their own, over ``lengths`` values."""
    power, square = np.ones((len(after), 1), np.uint64), _BASE
    lengths = lengths.astype(np.uint64)[:, None]
    while lengths.any():
        power = np.where(lengths & np.uint64(1), power * square, power)
        square, lengths = np.uint64(int(square) ** 2 % 2**64), lengths >> np.uint64(1)
    return before * power + after


def without_last(hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Prefix hashes from which the ``last`` value is taken off."""
    return (hashes - last) * _BASE_INVERSE


def gram_buckets(texts: Sequence[str | None], width: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets (0 to 2**bits - 1) of all overlapping runs of ``width`` bytes, and where each text's runs start.

    A-Z count as a-z and everything else in ASCII but letters and digits as one kind of break; every text begins and
    ends with a break. Only runs without a break inside count: others get the bucket 2**bits.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = _LETTERS[np.frombuffer(b" ".join([b"", *raw, b" " * width]), np.uint8)]
    n = len(data) - width + 1
    grams = np.zeros(n, np.uint64)
    for k in range(width):
        grams = grams * _BASE + _BYTE_CODES[data[k : k + n]]
    out = (mix(grams) >> np.uint64(64 - bits)).astype(np.int64)
    broken = data == 0x20
    for k in range(1, width - 1):
        out[broken[k : k + n]] = 1 << bits
    return out, np.cumsum([0, *(len(r) + 1 for r in raw)])


def shingle_sets(texts: Sequence[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of ``width`` consecutive words.

    A text with fewer words gives its whole sequence as one shingle, a text without words an empty set.
    """
    for part in slices([len(t or "") for t in texts]):
        words, starts = word_hashes(texts[part])
        rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            rolled = rolled * _BASE + words[k : k + len(rolled)]
        rolled = mix(rolled)
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            if b - a >= width:
                found = np.sort(rolled[a : b - width + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif b > a:
                whole = np.uint64(b - a)
                for w in words[a:b]:
                    whole = mix(np.array([whole * _BASE + w]))[0]
                yield np.array([whole])
            else:
                yield np.zeros(0, np.uint64)
