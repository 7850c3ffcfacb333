"""Documents rewritten for fill-in-the-middle training: a middle part moves behind the text around it.

A text is cut in three at token boundaries, where a token is a run of ASCII letters or any other single
character. ``psm`` puts the parts as prefix, suffix, middle, and ``spm`` as suffix, prefix, middle, each
behind its mark. Cuts and forms follow from a hash of the document's id, so a rerun gives the same rows.

Cuts are drawn as token numbers. :class:`BoundaryIndex` turns them into places in the text: line segments
follow the boundaries closely, and a small stored correction for each boundary makes the place exact.

A null text counts as empty. Empty texts and texts that hold a mark themselves stay ``plain``. A null id
is hashed as an empty one; rows that repeat an id are cut by the same draws.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
# Largest correction of a predicted boundary; it fits in one byte.
MAX_ERROR = 127
SCHEMA = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def token_boundaries(text: str) -> np.ndarray:
    """Where each token starts, in code points, and at last the text's length."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    other = ((points | 32) - np.uint32(ord("a"))) >= 26
    starts = other.copy()
    starts[:1] = True
    starts[1:] |= other[:-1]
    return np.append(np.flatnonzero(starts), len(points))


class BoundaryIndex:
    """Ascending numbers kept as line segments with an error bound, and a one-byte correction for each."""

    def __init__(self, boundaries: np.ndarray):
        self.fixes = np.zeros(len(boundaries), np.int8)
        segments, at = [], 0
        while at < len(boundaries):
            size, segment, fixes = 1, (at, int(boundaries[at]), 0.0), np.zeros(1, np.int64)
            while at + size < len(boundaries):
                longer = boundaries[at : at + 2 * size]
                slope = float(longer[-1] - longer[0]) / (len(longer) - 1)
                errors = longer - self._line(longer[0], slope, np.arange(len(longer)))
                if np.abs(errors).max() > MAX_ERROR:
                    break
                size, segment, fixes = len(longer), (at, int(longer[0]), slope), errors
            segments.append(segment)
            self.fixes[at : at + size] = fixes
            at += size
        starts, bases, slopes = zip(*segments)
        self.starts, self.bases, self.slopes = np.array(starts), np.array(bases), np.array(slopes)

    @staticmethod
    def _line(base, slope, steps):
        return base + np.floor(slope * steps).astype(np.int64)

    def __getitem__(self, rank: int) -> int:
        segment = np.searchsorted(self.starts, rank, "right") - 1
        predicted = self._line(self.bases[segment], self.slopes[segment], rank - self.starts[segment])
        return int(predicted + self.fixes[rank])


def draws(doc_id: int | None, seed: int = 1) -> list[int]:
    """Four unsigned 32-bit numbers from a document's id."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest[:16], ">u4").tolist()


def rearrange(text: str, drawn: list[int], plain_percent: int, suffix_first_percent: int) -> tuple:
    """Number of tokens, form, code points of prefix and middle, and the rewritten text."""
    boundaries = token_boundaries(text)
    n = len(boundaries) - 1
    if not text or any(mark in text for mark in MARKS) or drawn[2] % 100 >= 100 - plain_percent:
        return n, "plain", None, None, text
    index = BoundaryIndex(boundaries)
    first, last = (index[rank] for rank in sorted(draw % (n + 1) for draw in drawn[:2]))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if drawn[3] % 100 < suffix_first_percent:
        return n, "spm", first, last - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, last - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row per document: ``doc_id, n, form, prefix_chars, middle_chars, output``; ``n`` counts tokens.

    ``plain_percent`` of the texts stay as they are; of the others ``suffix_first_percent`` are ``spm``.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].astype("Int64")
            rows = [
                rearrange(text or "", draws(None if pd.isna(doc_id) else int(doc_id), seed), plain_percent, suffix_first_percent)
                for doc_id, text in zip(ids, batch["text"])
            ]
            out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            out.insert(0, "doc_id", ids.array)
            yield out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(rewrite, SCHEMA)


def original_text(output: Column, form: Column) -> Column:
    """The text that a row of :func:`fill_in_middle` was made from, put together from its parts."""
    parts = F.split(output, "<[PSM]>")
    orders = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    text = output
    for name, order in orders.items():
        text = F.when(form == name, F.concat(*[F.get(parts, F.lit(at)) for at in order])).otherwise(text)
    return text
