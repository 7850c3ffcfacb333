"""Sorting the suffixes of many short byte strings at once, in two stages.

A suffix is directly sorted only if it is smaller than the one that starts a byte later. All others follow
from those: going through the suffixes in order, bucket by bucket of their first byte, the suffix one byte
longer than the current one takes the next free place in its own bucket. Only order up to a given depth
matters here, so direct comparisons stop there.
"""

from __future__ import annotations

import numpy as np

END = 0


def joined_symbols(strings: list[bytes]) -> np.ndarray:
    """The strings in a row, each closed by ``END``; UTF-8 has no byte 255, so its symbols leave 0 free."""
    return np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one: decided where the first byte stops repeating."""
    last = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    rises = np.append(text[last[:-1]] < text[last[:-1] + 1], False)
    return np.repeat(rises, np.diff(last, prepend=-1))


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by their first ``depth`` symbols at least; ends come first."""
    padded = np.append(text, np.zeros(depth, np.uint8))
    strings = np.ndarray(len(text), f"S{depth}", padded, strides=(1,))
    smaller = _smaller_than_next(text) & (text != END)
    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(strings[direct], kind="stable")]
    symbols = np.flatnonzero(np.bincount(text, minlength=256))
    cuts = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[END].append(np.flatnonzero(text == END))
    order = []
    for symbol in symbols:
        added = waiting[symbol]
        newest = np.concatenate(added) if added else np.empty(0, np.int64)
        while symbol != END and len(newest):  # a repeated symbol: its suffixes follow within the bucket
            newest = newest[newest > 0] - 1
            newest = newest[text[newest] == symbol]
            added.append(newest)
        bucket = np.concatenate([*added, direct[cuts[symbol] : cuts[symbol + 1]]])
        order.append(bucket)
        longer = bucket[bucket > 0] - 1
        longer = longer[text[longer] > symbol]
        own = text[longer]
        longer = longer[np.argsort(own, kind="stable")]
        ends = np.cumsum(np.bincount(own, minlength=256))
        for target in np.unique(own):
            waiting[target].append(longer[ends[target - 1] : ends[target]])
    return np.concatenate(order)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Symbols, up to ``depth``, that each suffix in ``order`` shares with the one before it; 0 for the first."""
    padded = np.append(text, np.zeros(depth + 8, np.uint8))
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    shared = np.zeros(len(order), np.int64)
    same = np.arange(1, len(order))
    for at in range(0, depth, 8):
        differ = eights[order[same] + at] ^ eights[order[same - 1] + at]
        lowest = (differ & (~differ + np.uint64(1))).astype(np.float64)
        shared[same] = at + np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1)).astype(np.int64) // 8)
        same = same[differ == 0]
    return np.minimum(shared, depth)
