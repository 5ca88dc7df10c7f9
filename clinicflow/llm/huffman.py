"""Length-limited canonical Huffman codes over token ids, coded and decoded with numpy.

The code table is fixed by its code lengths alone.  Every ``STRIDE`` ids the coder notes
the bit offset, so a block is decoded from all its offsets at once by table lookup.
"""

from __future__ import annotations

import numpy as np

#: Longest code in bits; the decoding table has two to this power entries.
MAX_BITS = 18
#: Ids between two noted bit offsets.
STRIDE = 128


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits per id that minimise the total for these counts; 0 for ids that never occur.

    Package-merge: the cheapest items and packages of each of ``limit`` rounds are paired
    for the next, and an id gets one bit for every round in which it is among those used.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids need codes of more than {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    packages, rounds = np.empty(0), []
    for _ in range(limit):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        rounds.append(order < len(used))
        items = items[order]
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take, bits = 2 * len(used) - 2, np.zeros(len(used), np.uint8)
    for single in reversed(rounds):
        own = int(single[:take].sum())
        bits[:own] += 1
        take = 2 * (take - own)
    lengths[used] = bits
    return lengths


def _codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Used ids in code order, and their codes, shorter codes and smaller ids first."""
    used = np.flatnonzero(lengths)
    used = used[np.argsort(lengths[used], kind="stable")]
    bits = lengths[used].astype(np.int64)
    span = np.int64(1) << (MAX_BITS - bits)
    return used, (np.cumsum(span) - span) >> (MAX_BITS - bits)


class Coder:
    def __init__(self, lengths: np.ndarray):
        used, codes = _codes(lengths)
        self.lengths = lengths.astype(np.int64)
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[used] = codes

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """(bits as big-endian 32-bit words, bit offset of every ``STRIDE``-th id)."""
        bits = self.lengths[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        words = np.zeros(int(ends[-1] if len(ids) else 0) // 32 + 2, np.uint64)
        if len(ids):
            at = starts >> 5
            value = self.codes[ids] << (64 - (starts & 31) - bits).astype(np.uint64)
            first = np.flatnonzero(np.diff(at, prepend=-1))
            words[at[first]] += np.add.reduceat(value >> np.uint64(32), first)
            words[at[first] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
        return words.astype(">u4").tobytes(), starts[::STRIDE].astype("<u4").tobytes()


class Decoder:
    def __init__(self, lengths: np.ndarray):
        used, _ = _codes(lengths)
        spans = 1 << (MAX_BITS - lengths[used].astype(np.int64))
        rest = (1 << MAX_BITS) - int(spans.sum())
        self.ids = np.concatenate([np.repeat(used, spans), np.zeros(rest, int)]).astype("<u4")
        self.bits = np.concatenate(
            [np.repeat(lengths[used], spans), np.zeros(rest, np.uint8)]).astype(np.int64)

    def decode(self, payload: bytes, offsets: bytes, n: int) -> np.ndarray:
        at = np.frombuffer(offsets, "<u4").astype(np.int64)
        words = np.frombuffer(payload, ">u4").astype(np.uint64)
        words = np.concatenate([words, np.zeros(STRIDE * MAX_BITS // 32 + 2, np.uint64)])
        windows = (words[:-1] << np.uint64(32)) | words[1:]
        out = np.empty((STRIDE, len(at)), "<u4")
        for step in range(STRIDE):
            shift = (64 - MAX_BITS - (at & 31)).astype(np.uint64)
            code = (windows[at >> 5] >> shift) & np.uint64((1 << MAX_BITS) - 1)
            code = code.astype(np.int64)
            out[step] = self.ids[code]
            at = at + self.bits[code]
        return out.T.reshape(-1)[:n]
