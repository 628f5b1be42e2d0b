"""Fixed-length windows of symbols, routed so that equal windows meet.

A window of ``width`` symbols is labelled with the least hash of the ``k``-grams
in it.  The label depends on nothing but the window's content, so equal windows
have equal labels wherever they stand.  Neighbouring windows mostly owe their
label to the same ``k``-gram (the last, of equal ones); such a run is one
*segment*, and only segments whose label occurs twice can hold a repeated window.
"""

from __future__ import annotations

import numpy as np

from stopwise.llm.flat import RangeHash


def sliding_min(values: np.ndarray, m: int) -> np.ndarray:
    """Least of each ``m`` neighbouring values, by block-wise running minima."""
    n = len(values) - m + 1
    if n <= 0:
        return values[:0]
    size = -(-len(values) // m) * m
    padded = np.full(size, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, m)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[m - 1 : m - 1 + n])


def segments(symbols: np.ndarray, first: np.ndarray, width: int, k: int) -> dict[str, np.ndarray]:
    """Runs of windows labelled by one ``k``-gram, in the texts that begin at ``first[:-1]``.

    ``text`` is the index of the text, ``start`` the first window's place in it,
    ``run`` the number of windows, ``label`` their label, and ``content`` a hash
    of all ``run + width - 1`` symbols.
    """
    ranges = RangeHash(symbols)
    grams = ranges.grams(k)
    least = sliding_min(grams, width - k + 1)
    windows = np.maximum(np.diff(first) - width + 1, 0)
    text = np.repeat(np.arange(len(windows)), windows)
    place = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = first[:-1][text] + place
    label = least[at]
    new = np.ones(len(at), bool)
    new[1:] = (label[1:] != label[:-1]) | (text[1:] != text[:-1]) | (grams[at[1:] + width - k] == label[1:])
    begin = np.flatnonzero(new)
    run = np.diff(np.append(begin, len(at)))
    start = at[begin]
    return {
        "text": text[begin],
        "start": place[begin],
        "run": run,
        "label": label[begin].view(np.int64),
        "content": ranges.of(start, start + run + width - 1).view(np.int64),
    }
