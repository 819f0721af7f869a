"""Simple-8b: as many whole numbers as fit into each 64-bit word.

The top four bits of a word select how many values it holds and how wide they are; the
other 60 bits hold them, first value lowest. A value of 2^60 or more is escaped: a word
with selector 15 announces it, the next word is the value. Numbers are packed in blocks of
``BLOCK`` values with an offset each, so blocks are packed and unpacked side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Values per word and their width in bits, by selector.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
ESCAPE = 15


def _select(bits: np.ndarray) -> np.ndarray:
    """The selector that takes the most values from each place on; ``bits`` ends with as many places to spare."""
    n = len(bits) - LAYOUTS[0][0]
    chosen = np.full(n, ESCAPE, np.uint8)
    widest, reach = bits, 1
    for s in reversed(range(len(LAYOUTS))):
        count, width = LAYOUTS[s]
        # The widest of ``count`` values is that of two runs which overlap or meet.
        while reach < count:
            step = min(reach, count - reach)
            widest, reach = np.maximum(widest[:-step], widest[step:]), reach + step
        chosen = np.minimum(chosen, (widest[:n] > width) * np.uint8(ESCAPE) | np.uint8(s))
    return chosen


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, offset of each block's first word) of unsigned 64-bit ``values``."""
    n = len(values)
    if n == 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    blocks = -(-n // BLOCK)
    # A row for each block; zeros behind it let its last word have room to spare.
    row = BLOCK + LAYOUTS[0][0]
    padded = np.zeros((blocks, row), np.uint64)
    padded[:, :BLOCK] = np.append(values.astype(np.uint64), np.zeros(blocks * BLOCK - n, np.uint64)).reshape(blocks, BLOCK)
    padded = padded.ravel()
    # A number's width is the exponent of its floating-point form.
    bits = np.maximum((padded.astype(np.float64).view(np.int64) >> 52) - 1022, 0).astype(np.uint8)
    selectors = np.append(_select(bits), np.full(LAYOUTS[0][0], ESCAPE, np.uint8))
    steps = np.array([c for c, _ in LAYOUTS] + [0, 1], np.uint8)[selectors]
    # All blocks step from word to word together.
    starts, owners = [], []
    block = np.arange(blocks)
    at, ends = block * row, block * row + np.minimum(BLOCK, n - block * BLOCK)
    while len(at):
        starts.append(at)
        owners.append(block)
        at = at + steps.take(at)
        going = at < ends.take(block)
        at, block = at[going], block[going]
    start, owner = map(np.concatenate, (starts, owners))
    order = np.argsort(start, kind="stable")
    start, owner = start[order], owner[order]
    selector = selectors[start]
    escaped = selector == ESCAPE
    place = np.arange(len(start)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(start) + int(escaped.sum()), np.uint64)
    for s, (count, width) in enumerate(LAYOUTS):
        mine = np.flatnonzero(selector == s)
        if len(mine):
            source, packed = start[mine], np.full(len(mine), s << 60, np.uint64)
            for k in range(count):
                packed |= padded.take(source + k) << np.uint64(k * width)
            words[place[mine]] = packed
    words[place[escaped]] = np.uint64(ESCAPE << 60)
    words[place[escaped] + 1] = padded[start[escaped]]
    return words, place[np.flatnonzero(np.diff(owner, prepend=-1))]


def decode(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``encode`` packed."""
    out = np.zeros(n, np.uint64)
    if n == 0:
        return out
    selector = (words >> np.uint64(60)).astype(np.int64)
    head = np.ones(len(words), bool)
    marks = np.flatnonzero(selector == ESCAPE)
    if len(marks):  # the word after an escape is a plain value and may look like anything, an escape too
        last = -2
        for m in marks.tolist():
            if m != last + 1:
                head[m + 1] = False
                last = m
    place = np.flatnonzero(head)
    selector = selector[place]
    counts = np.array([c for c, _ in LAYOUTS] + [0, 1])[selector]
    block = np.searchsorted(offsets, place, side="right") - 1
    before = np.cumsum(counts) - counts
    first = np.searchsorted(place, offsets)
    start = before - before[first][block] + block * BLOCK
    end = np.minimum((block + 1) * BLOCK, n)
    for s, (count, width) in enumerate(LAYOUTS):
        mine = np.flatnonzero(selector == s)
        if len(mine) == 0:
            continue
        target = start[mine, None] + np.arange(count)
        packed = (words[place[mine], None] >> (np.arange(count, dtype=np.uint64) * np.uint64(width))) & np.uint64((1 << width) - 1)
        inside = target < end[mine, None]
        out[target[inside]] = packed[inside]
    escaped = selector == ESCAPE
    out[start[escaped]] = words[place[escaped] + 1]
    return out
