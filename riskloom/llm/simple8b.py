"""Simple-8b coding of token ids: as many ids per 64-bit word as their widths allow.

The lowest four bits of a word select how many ids share its other sixty bits.
Wide ids in a block of mostly narrow ones are written as an escape code, with
their values in a separate list, so that they don't widen their neighbours.
"""

from __future__ import annotations

import numpy as np

#: ids per word and bits per id, by selector
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
#: widths whose largest value can serve as escape code
ESCAPE_WIDTHS = (12, 15)


def encode(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """``(escape width or 0, 64-bit words, escaped ids)`` of unsigned 32-bit ids."""
    ids = ids.astype(np.uint64)
    cost = {0: 8 * len(ids) / max(1, 60 // max(1, int(ids.max(initial=0)).bit_length()))}
    cost |= {w: 8 * len(ids) / (60 // w) + 4 * np.count_nonzero(ids >= (1 << w) - 1) for w in ESCAPE_WIDTHS}
    escape, escaped = min(cost, key=cost.get), np.empty(0, np.uint32)
    if escape:
        code = np.uint64((1 << escape) - 1)
        escaped = ids[ids >= code].astype(np.uint32)
        ids = np.minimum(ids, code)
    n, bits = len(ids), np.frexp(ids.astype(np.float64))[1].astype(np.int8)
    # the narrowest width that holds every id fits everywhere; fewer and fewer places fit the ones below
    widest = int(np.searchsorted(WIDTHS, bits.max(initial=0)))
    selector, at = np.full(n, widest), np.arange(n)
    for s in range(widest - 1, -1, -1):
        wide = np.concatenate(([0], np.cumsum(bits > WIDTHS[s], dtype=np.int32)))
        at = at[wide[np.minimum(at + COUNTS[s], n)] == wide[at]]
        if not len(at):
            break
        selector[at] = s
    steps, starts, i = COUNTS[selector].tolist(), [], 0
    while i < n:
        starts.append(i)
        i += steps[i]
    starts = np.array(starts, np.int64)
    padded, words = np.concatenate((ids, np.zeros(240, np.uint64))), np.zeros(len(starts), np.uint64)
    chosen = selector[starts]
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        k = np.arange(COUNTS[s])
        shifts = (4 + k * WIDTHS[s]).astype(np.uint64) if WIDTHS[s] else np.zeros(len(k), np.uint64)
        words[rows] = np.bitwise_or.reduce(padded[starts[rows, None] + k] << shifts, axis=1) | np.uint64(s) \
            if WIDTHS[s] else np.uint64(s)
    return escape, words, escaped


def decode(escape: int, words: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``encode`` was given, as unsigned 32-bit integers."""
    chosen = (words & np.uint64(15)).astype(np.int64)
    stops = np.cumsum(COUNTS[chosen])
    out = np.zeros(int(stops[-1]) if len(stops) else 0, np.uint32)
    for s in np.unique(chosen):
        if WIDTHS[s]:
            rows, k = np.flatnonzero(chosen == s), np.arange(COUNTS[s])
            values = words[rows, None] >> (4 + k * WIDTHS[s]).astype(np.uint64) & np.uint64((1 << int(WIDTHS[s])) - 1)
            out[(stops[rows] - COUNTS[s])[:, None] + k] = values
    out = out[:n]
    if escape:
        out[out == (1 << escape) - 1] = escaped
    return out
