"""Shingle sets and their signatures, computed per text inside tasks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE = 5
_U = np.uint64
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.random.default_rng(20240229).integers(0, 1 << 31, 1024, dtype=np.uint32) * 2 + 1


def _first_bytes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes of ``data`` from each place ``at`` on, as one number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[at]


def _up_to_3(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The XXH3 hashes of one to three bytes, the lowest ones of ``first``."""
    middle, last = (first >> (at << _U(3)) & _U(0xFF) for at in (size >> _U(1), size - _U(1)))
    value = ((first & _U(0xFF)) << _U(16) | middle << _U(24) | last | size << _U(8)) ^ _U(0x87275A9B)
    value = (value ^ value >> _U(33)) * _U(0xC2B2AE3D27D4EB4F)
    value = (value ^ value >> _U(29)) * _U(0x165667B19E3779F9)
    return value ^ value >> _U(32)


def _up_to_8(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The XXH3 hashes of four to eight bytes, the lowest ones of ``first``."""
    last = first >> ((size - _U(4)) << _U(3)) & _U(0xFFFFFFFF)
    value = last + (first << _U(32)) ^ _U(0xC73AB174C5ECD5A2)
    value ^= (value << _U(49) | value >> _U(15)) ^ (value << _U(24) | value >> _U(40))
    value *= _U(0x9FB21C651E98DF25)
    value = (value ^ (value >> _U(35)) + size) * _U(0x9FB21C651E98DF25)
    return value ^ value >> _U(28)


class Words:
    """Where the words of many ``texts`` (an array of strings or bytes; null: empty) start and end.

    ``data`` has the bytes of all texts, with ASCII capitals as small letters, and eight more. Text ``i``
    goes from ``edges[i]`` to ``edges[i + 1]``. One pass over all bytes takes far less time than a
    list of words for each text.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        _, edges, data = texts.buffers()
        edges = (np.frombuffer(edges, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts)
                 else np.zeros(1, np.int64))
        self.edges, size = edges - edges[0], int(edges[-1] - edges[0])
        self.data = np.zeros(size + 8, np.uint8)
        if size:
            self.data[:size] = np.frombuffer(data, np.uint8)[edges[0]:edges[-1]]
        self.data += (self.data - np.uint8(65) < 26) * np.uint8(32)
        space = (self.data[:size + 1] == 32) | (self.data[:size + 1] - np.uint8(9) < 5)
        space[size] = True
        start, end = ~space, space.copy()
        start[1:] &= space[:-1]
        end[1:] &= ~space[:-1]
        end[0] = False
        start[self.edges] = ~space[self.edges]
        inner = self.edges[self.edges > 0]
        end[inner] = ~space[inner - 1]
        self.starts, self.ends = np.flatnonzero(start), np.flatnonzero(end)

    def before(self, places: np.ndarray) -> np.ndarray:
        """How many words start before each of ``places``."""
        return np.searchsorted(self.starts, places)

    def hashes(self) -> np.ndarray:
        """The XXH3 hash of every word."""
        size = (self.ends - self.starts).astype(np.uint64)
        first = _first_bytes(self.data, self.starts)
        found = _up_to_8(first, size)
        short, long = np.flatnonzero(size < 4), np.flatnonzero(size > 8)
        found[short] = _up_to_3(first[short], size[short])
        data = self.data.tobytes()
        found[long] = np.fromiter(
            (xxhash.xxh3_64_intdigest(data[start:end])
             for start, end in zip(self.starts[long].tolist(), self.ends[long].tolist())), np.uint64, len(long))
        return found


def lines_of_texts(texts: pa.Array) -> list[list[tuple[int, int]]]:
    """For each text, where each of its lines ends (in bytes) and how many words it has."""
    words = Words(texts)
    breaks = np.flatnonzero(words.data == ord("\n"))
    rows = np.append(np.arange(len(texts)), np.searchsorted(words.edges, breaks, "right") - 1)
    ends = np.append(words.edges[1:], breaks)
    order = np.lexsort((ends, rows))
    rows, ends = rows[order], ends[order]
    lines = list(zip((ends - words.edges[rows]).tolist(), np.diff(words.before(ends), prepend=0).tolist()))
    edges = np.searchsorted(rows, np.arange(len(texts) + 1)).tolist()
    return [lines[start:end] for start, end in zip(edges, edges[1:])]


def _encoded(text: str | None) -> pa.Array:
    return pa.array([(text or "").encode("utf-8", "surrogatepass")], pa.binary())


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """The shingle that starts at each word, from the hashes of the words in their order."""
    count = max(len(hashes) - SHINGLE + 1, 0)
    mixed = np.zeros(count, dtype=np.uint64)
    for k in range(SHINGLE):
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ hashes[k:k + count]) * _MIX
    return mixed ^ (mixed >> np.uint64(32))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct 5-word shingles of each text as 64-bit hashes, sorted.

    ASCII capitals count as small letters. A text of one to four words has its whole word sequence
    as its only shingle; null and blank texts have none.
    """
    words = Words(texts)
    mixed, firsts = _mixed(words.hashes()), words.before(words.edges).tolist()
    found = []
    for start, end in zip(firsts, firsts[1:]):
        if end - start >= SHINGLE:
            found.append(np.sort(mixed[start:end - SHINGLE + 1]))
        else:
            some = b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[start:end], words.ends[start:end]))
            found.append(np.array([xxhash.xxh3_64_intdigest(some)] if some else [], dtype=np.uint64))
    if not found:
        return []
    every = np.concatenate(found)
    ends = np.cumsum([len(one) for one in found])
    new = np.append(True, every[1:] != every[:-1])
    new[ends[ends < len(every)]] = True
    return np.split(every[new], np.append(0, np.cumsum(new))[ends[:-1]]) if len(every) else found


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of ``text``, sorted."""
    return shingle_sets(_encoded(text))[0]


def _sliding(pick: np.ufunc, values: np.ndarray, run: int) -> np.ndarray:
    """The smallest or largest (``pick``) of every ``run`` values in a row."""
    reach = 1
    while reach < run:
        step = min(reach, run - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


def windows_of_texts(texts: pa.Array, width: int, passage: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts, first words and signed hashes of windows of ``width`` words, placed by content.

    A window starts where a shingle's hash is the smallest in some run of ``passage - width + 1``
    window starts. So two texts that share ``passage`` words in a row share a window at least,
    wherever the passage stands in them. ``width`` is a multiple of the shingle's five words.
    """
    words = Words(texts)
    shingles, firsts = _mixed(words.hashes()), words.before(words.edges)
    found = []
    for first, count in zip(firsts.tolist(), np.diff(firsts).tolist()):
        starts = count - width + 1
        if starts > 0:
            order, run = shingles[first:first + starts], min(passage - width + 1, starts)
            low = np.zeros(starts + run - 1, np.uint64)
            low[run - 1:starts] = _sliding(np.minimum, order, run)
            found.append(np.flatnonzero(order == _sliding(np.maximum, low, run)) + first)
    at = np.concatenate(found) if found else np.zeros(0, np.int64)
    name = np.zeros(len(at), dtype=np.uint64)
    for k in range(0, width, SHINGLE):
        name = (name ^ (name >> np.uint64(29)) ^ shingles[at + k]) * _MIX
    text = np.searchsorted(firsts, at, "right") - 1
    return text, at - firsts[text], name.view(np.int64)


def anchored_windows(text: str | None, width: int, passage: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and signed hashes of the windows of one text."""
    return windows_of_texts(_encoded(text), width, passage)[1:]


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit name of a shingle set; equal sets share it."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def minima(sets: list[np.ndarray], size: int) -> np.ndarray:
    """The smallest value of each of ``size`` 32-bit hash functions over non-empty sets, a row per set."""
    low = np.empty((size, len(sets)), dtype=np.uint32)
    if sets:
        short = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0] + [len(one) for one in sets[:-1]])
        for row, odd in zip(low, _ODD[:size]):
            np.minimum.reduceat(odd * short, starts, out=row)
    return low.T


class MinHash:
    """Sixteen bits of each minimum: equal with a chance of the Jaccard similarity plus 2**-16."""

    width = 2

    def sign(self, sets: list[np.ndarray], size: int) -> list[bytes]:
        low = minima(sets, size)
        return [row.tobytes() for row in ((low.astype(np.uint64) * _MIX) >> np.uint64(48)).astype("<u2")]

    def estimate(self, left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Jaccard similarity of row pairs of signatures."""
        return (left.view("<u2") == right.view("<u2")).mean(axis=1)


class SetSketch:
    """Registers that keep each minimum only as a step on an exponential scale, in one byte.

    With values spread exponentially (rate ``RATE``), a register is ``floor(1 - log_BASE(minimum))``,
    cut to 0..255, so the sketch of a union is the larger register at each place, and similar sets
    share most registers. Sets of up to ten million shingles fit the scale.
    """

    width = 1
    BASE, RATE = 1.1, 20.0

    def sign(self, sets: list[np.ndarray], size: int) -> list[bytes]:
        low = (minima(sets, size).astype(np.float64) + 1.0) / 2.0 ** 32
        steps = np.floor(1.0 - np.log(-np.log1p(-np.minimum(low, 1 - 1e-16)) / self.RATE)
                         / math.log(self.BASE))
        return [row.tobytes() for row in np.clip(steps, 0, 255).astype(np.uint8)]

    def _exceeds(self, share: np.ndarray) -> np.ndarray:
        """Chance of a larger register, from the share of the union that only this set has."""
        steps = -np.log1p(-np.clip(share, 0, 1) * (self.BASE - 1) / self.BASE)
        return np.clip(steps / math.log(self.BASE), 1e-9, 1)

    def estimate(self, left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Most likely Jaccard similarity, given how many registers are larger, smaller and equal.

        ``sizes`` holds both set sizes. The chance that one register exceeds the other depends on
        the share of the union that only the first set has, and the same the other way round; the
        likelihood of the three counts is evaluated on a grid of similarities.
        """
        more = (left > right).sum(axis=1)[:, None]
        less = (left < right).sum(axis=1)[:, None]
        same = left.shape[1] - more - less
        u = (sizes[:, 0] / sizes.sum(axis=1))[:, None]
        v = 1.0 - u
        grid = np.linspace(0.0, 1.0, 101)[None, :] * np.minimum(u / v, v / u)
        p, q = self._exceeds(u - v * grid), self._exceeds(v - u * grid)
        likelihood = (more * np.log(p) + less * np.log(q)
                      + same * np.log(np.clip(1 - p - q, 1e-9, 1)))
        return grid[np.arange(len(grid)), likelihood.argmax(axis=1)]
