"""Winnowed anchors: positions that equal texts choose alike, wherever they stand."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from diamondmart.llm.words import slice_hashes


@dataclass
class Spans:
    """Stretches of text whose windows all have the same anchor.

    Windows start at ``starts`` to ``starts + sizes - window``; ``seeds`` hashes the text at
    the anchor, ``lefts`` counts the values before it and ``hashes`` stands for the whole span.
    """

    documents: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    seeds: np.ndarray
    lefts: np.ndarray
    hashes: np.ndarray


def anchored_spans(values: np.ndarray, first: np.ndarray, window: int, seed: int) -> Spans:
    """Anchor every window of consecutive documents at its smallest seed hash, leftmost if equal.

    ``values`` are 64-bit hashes of words or bytes; document d has values first[d]:first[d + 1].
    Equal windows have equal anchors, so each repeat of a window is found at the same seed.
    """
    n = len(values)
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(np.arange(n) + window <= np.repeat(first[1:], np.diff(first)))
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Spans(none, none, none, none.view(np.uint64), none, none.view(np.uint64))
    at = np.arange(n - seed + 1)
    hashes = slice_hashes(values, at, at + seed)
    least, place, width = hashes, at.astype(np.int32), 1
    choices = window - seed + 1
    while width < choices:
        step = min(width, choices - width)
        right = least[step:] < least[:-step]
        place = np.where(right, place[step:], place[:-step])
        least = np.minimum(least[step:], least[:-step])
        width += step
    anchors = place[starts]
    begins = np.flatnonzero(np.diff(anchors, prepend=-1) | (np.diff(starts, prepend=-2) != 1))
    lasts = np.append(begins[1:], len(starts)) - 1
    from_, to = starts[begins], starts[lasts] + window
    return Spans(document[from_], from_, to - from_, hashes[anchors[begins]], anchors[begins] - from_, slice_hashes(values, from_, to))
