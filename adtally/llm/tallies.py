"""How often 64-bit hashes occur over a whole corpus, told back to each group of rows that holds them.

Groups of rows ("blocks") send their distinct hashes, each with a weight, to ranges of the hash space,
where weights are added up; the totals go back in the order the hashes came. A hash leaves its block once,
however many rows repeat it, so a very common one reaches its range once a block. Only 32 bits of a hash
travel besides its range, so a total can be too high when two hashes fall together, never too low.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Totals and weights are kept in one byte; this one stands for itself and all above.
MANY = 255
HASHES_PER_RANGE = 2_000_000
SENT = "block bigint, hashes_from int, hashes binary, weights binary"


def range_bits(hashes: int) -> int:
    """Bits that name a range when about this many hashes are sent."""
    return max(1, (max(1, hashes) // HASHES_PER_RANGE).bit_length())


def sent(block: int, hashes: np.ndarray, weights: np.ndarray, bits: int) -> pd.DataFrame:
    """A block's sorted distinct hashes as rows of ``SENT``, one for each range they touch."""
    ranges = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(ranges, prepend=-1))
    short = ((hashes << np.uint64(bits)) >> np.uint64(32)).astype("<u4")
    weights = np.minimum(weights, MANY).astype(np.uint8)
    bounds = list(zip(starts, [*starts[1:], len(hashes)]))
    return pd.DataFrame({
        "block": np.full(len(starts), block, np.int64),
        "hashes_from": ranges[starts].astype(np.int32),
        "hashes": [short[a:b].tobytes() for a, b in bounds],
        "weights": [weights[a:b].tobytes() for a, b in bounds],
    })


def _totals(rows: pd.DataFrame) -> pd.DataFrame:
    hashes = np.frombuffer(b"".join(rows["hashes"]), "<u4")
    weights = np.frombuffer(b"".join(rows["weights"]), np.uint8)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sums = np.minimum(np.add.reduceat(weights[order], first, dtype=np.int64), MANY).astype(np.uint8)
    totals = np.empty(len(hashes), np.uint8)
    totals[order] = np.repeat(sums, np.diff([*first, len(hashes)]))
    ends = np.cumsum(rows["weights"].map(len))
    parts = [totals[end - size : end].tobytes() for end, size in zip(ends, rows["weights"].map(len))]
    return pd.DataFrame({"block": rows["block"], "hashes_from": rows["hashes_from"], "totals": parts})


def totals(rows: DataFrame) -> DataFrame:
    """For each row of ``SENT`` the totals of its hashes over all rows: ``block, hashes_from, totals``."""
    return rows.groupBy("hashes_from").applyInPandas(_totals, "block bigint, hashes_from int, totals binary")


def joined(rows: pd.DataFrame) -> np.ndarray:
    """One block's totals, in the order of the hashes it sent."""
    return np.frombuffer(b"".join(rows.sort_values("hashes_from")["totals"]), np.uint8)
