"""Content-defined anchors: where equal stretches of bytes, wherever they lie, are cut and named alike.

Every window of ``WINDOW`` bytes is named by the smallest hash among the
``GRAM``-byte strings in it, the leftmost one if several are equal. Equal
windows have equal names, and neighbouring windows mostly share one, so text
falls into runs of windows that can be sent where their equals are.
"""

from __future__ import annotations

import numpy as np

from triphase.llm.hashing import span_hashes

WINDOW = 100
GRAM = 32
#: Positions fit in the low bits, below the hash, so that one minimum finds both.
_POSITION_BITS = 20
_SEGMENT = (1 << _POSITION_BITS) - WINDOW


def window_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of equal name: first window, end (exclusive), name, and a hash of all bytes they cover.

    No window crosses a text's end.
    """
    inside = np.zeros(len(data) + 1, np.int32)
    long = np.diff(offsets) >= WINDOW
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - WINDOW + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    starts, ends, names, contents = [], [], [], []
    for at in range(0, max(0, len(data) - WINDOW + 1), _SEGMENT):
        part = data[at:at + _SEGMENT + WINDOW - 1]
        place = np.arange(len(part) - GRAM + 1)
        least = span_hashes(part, place, place + GRAM) >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)
        least |= place.astype(np.uint64)
        span, want = 1, WINDOW - GRAM + 1
        while span < want:  # minima over 2, 4, 8, ... strings, then over all of a window's
            step = min(span, want - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        valid = inside[at:at + len(least)]
        change = np.r_[True, (least[1:] != least[:-1]) | (valid[1:] != valid[:-1])]
        first = np.flatnonzero(change)
        last = np.r_[first[1:], len(least)]
        own = valid[first]
        first, last = first[own], last[own]
        starts.append(first + at)
        ends.append(last + at)
        names.append(least[first] >> np.uint64(_POSITION_BITS))
        contents.append(span_hashes(part, first, last + WINDOW - 1))
    if not starts:
        starts, ends, names, contents = ([np.empty(0, t)] for t in (np.int64, np.int64, np.uint64, np.uint64))
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(names), np.concatenate(contents)
