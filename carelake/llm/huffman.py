"""Canonical Huffman codes of limited length for token ids, in numpy.

A block's codes follow one another as bits, highest bit first.  The bit offset of every
LANE-th id is kept, so the decoder reads all lanes of a block side by side, one table
lookup per id.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 16
LANE = 256


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits per symbol (0 where the count is 0) of the best code with at most `limit` bits, by package-merge."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need codes of more than {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    level, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(limit - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        order = np.argsort(both, kind="stable")
        level = both[order]
        is_leaf.append(order < len(leaves))
    take = 2 * len(leaves) - 2
    for leaf in reversed(is_leaf):
        own = int(leaf[:take].sum())
        lengths[used[:own]] += 1
        take = 2 * (take - own)
    return lengths


def _canonical(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols in code order, and each one's code at the top of MAX_BITS bits."""
    symbols = np.flatnonzero(lengths)
    symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
    room = 1 << (MAX_BITS - lengths[symbols].astype(np.int64))
    return symbols, np.cumsum(room) - room


def encoder(lengths: np.ndarray):
    """Function from ids to (bytes, bit offsets of every LANE-th id)."""
    symbols, tops = _canonical(lengths)
    codes = np.zeros(len(lengths), np.uint64)
    codes[symbols] = tops >> (MAX_BITS - lengths[symbols].astype(np.int64))
    sizes = lengths.astype(np.uint64)

    def encode(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        ends = np.cumsum(sizes[ids], dtype=np.uint64)
        checkpoints = np.concatenate([[0], ends[LANE - 1:-1:LANE]]).astype(np.uint64)
        code, size = codes[ids], sizes[ids]
        for _ in range(2):  # join neighbours: four codes take at most 64 bits
            if len(code) % 2:
                code, size = np.append(code, np.uint64(0)), np.append(size, np.uint64(0))
            code, size = code[::2] << size[1::2] | code[1::2], size[::2] + size[1::2]
        end = np.cumsum(size, dtype=np.uint64)
        start = end - size
        word, after = (start >> np.uint64(6)).astype(np.int64), (start & np.uint64(63)) + size
        over = after > 64
        head = np.where(over, code >> np.where(over, after - np.uint64(64), np.uint64(0)),
                        code << np.where(over, np.uint64(0), np.uint64(64) - after))
        out = np.zeros(int(end[-1] >> np.uint64(6)) + 2, np.uint64)
        own, at = np.unique(word, return_index=True)
        out[own] = np.bitwise_or.reduceat(head, at)
        out[word[over] + 1] |= code[over] << (np.uint64(128) - after[over])
        return out.astype(">u8").tobytes()[:-(-int(end[-1]) // 8)], checkpoints

    return encode


def decoder(lengths: np.ndarray):
    """Function from (bytes, bit offsets, number of ids) back to the ids."""
    symbols, _ = _canonical(lengths)
    room = 1 << (MAX_BITS - lengths[symbols].astype(np.int64))
    # By the next MAX_BITS bits: the symbol, and below it the size of its code in five bits.
    table = np.zeros(1 << MAX_BITS, np.uint32)
    table[:room.sum()] = np.repeat(symbols << 5 | lengths[symbols], room)

    def decode(data: bytes, checkpoints: np.ndarray, number: int) -> np.ndarray:
        raw = np.frombuffer(data + bytes(4), np.uint8).astype(np.uint32)
        three = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
        at, last = checkpoints.astype(np.int64), len(three) - 1
        ids = np.empty((min(LANE, number), len(at)), np.uint32)
        for step in range(len(ids)):
            window = three[np.minimum(at >> 3, last)] >> (8 - (at & 7)).astype(np.uint32) & 0xFFFF
            ids[step] = found = table[window]
            at += found & 31
        return (ids >> 5).T.ravel()[:number]

    return decode
