"""Content-defined anchors: places that equal passages choose alike, wherever they stand.

The anchor of a window is its smallest hash of a short run inside it. It depends on nothing outside
the window, so two equal windows always have equal anchors at the same distance. Passages can then be
matched by grouping on anchors, with far fewer rows than windows.
"""

from __future__ import annotations

import numpy as np

PRIME = 0x9E3779B97F4A7C15
INVERSE = pow(PRIME, -1, 1 << 64)
GATHERED = 4096  # runs whose anchors are looked up together, which bounds memory


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive values."""
    if len(values) < length:
        return np.empty(0, dtype=np.uint64)
    up, down = powers(PRIME, len(values)), powers(INVERSE, len(values) - length + 1)
    mixed = BYTES[values] if values.dtype == np.uint8 else mix(values.astype(np.uint64) + np.uint64(1))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mixed * up)])
    return mix((sums[length:] - sums[:-length]) * down)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a text in UTF-8, which ASCII white space separates."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(before, sizes)
    return mix(np.add.reduceat((data[place + np.repeat(starts, sizes)].astype(np.uint64) + np.uint64(1)) * powers(PRIME, int(sizes.max()))[place], before))


def anchor_runs(hashes: np.ndarray, windows: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of the first ``windows`` windows, each the smallest of ``reach`` hashes from its start on.

    Returns anchor, first window and last window (inclusive) of every run of windows with one anchor.
    """
    if windows <= 0:
        return (np.empty(0, dtype=np.int64),) * 3
    least, step = hashes, 1
    while step < reach:  # doubling: the smaller of two overlapping halves
        shift = min(step, reach - step)
        least = np.minimum(least[:-shift], least[shift:])
        step += shift
    least = least[:windows]
    # the anchor changes where the smallest hash does, and where the window before started with it
    changed = (least[1:] != least[:-1]) | (hashes[:windows - 1] == least[:-1])
    first = np.flatnonzero(np.concatenate([[True], changed]))
    reached = np.lib.stride_tricks.sliding_window_view(hashes, reach)
    at = np.concatenate([reached[first[i:i + GATHERED]].argmin(axis=1) for i in range(0, len(first), GATHERED)]) + first
    return at, first, np.append(first[1:], windows) - 1


def joined_anchor_runs(texts: list[bytes], length: int, head: int) -> tuple[np.ndarray, ...]:
    """Anchors of the windows of ``length`` bytes in each text, by hashes of ``head`` bytes.

    Texts are hashed as one string, since short arrays cost more time than their work. Windows across two texts
    are left out. Returns the index of the text, the anchor's hash, and anchor, first and last window in the text.
    """
    ends = np.cumsum([len(t) for t in texts])
    hashes = run_hashes(np.frombuffer(b"".join(texts), dtype=np.uint8), head)
    at, first, last = anchor_runs(hashes, int(ends[-1]) - length + 1, length - head + 1)
    of = np.searchsorted(ends, last, side="right")  # more windows lie across two texts than one anchor can have
    starts = np.concatenate([[0], ends[:-1]])[of]
    first, last = np.maximum(first, starts), np.minimum(last, ends[of] - length)
    own = first <= last
    return of[own], hashes[at[own]], *((x - starts)[own] for x in (at, first, last))
