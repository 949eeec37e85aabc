"""Simple-8b encoding of unsigned 32-bit ids (Anh and Moffat, 2010), with blocks and escapes.

The top four bits of a 64-bit word select how many ids are packed into the other 60, starting at the
least significant bit. An all-ones slot is an escape marker: the full id is stored in a separate
array, so a rare large id does not widen the other slots. Words never cross block boundaries, so
decoding can start at any block.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Ids per word and bits per id, by selector. Selectors 0 and 1 are runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PAYLOAD_BITS = 60

# Ids at or above this value would need at least half a word, which is the cost of an escape.
ESCAPE_THRESHOLD = (1 << 20) - 1

IDS_PER_BLOCK = 1024

_ONE_BIT_SELECTOR = 2


class EncodedIds(NamedTuple):
    """Encoded ids. Row b of ``offsets`` holds the id, word and escape offsets of block b."""

    words: np.ndarray
    escapes: np.ndarray
    offsets: np.ndarray


def encode(ids: np.ndarray, block_size: int = IDS_PER_BLOCK) -> EncodedIds:
    """Encode ids in blocks, greedily packing as many as possible into each word."""
    best_selectors = _best_selectors(ids, block_size)
    bounds = np.append(np.arange(0, len(ids), block_size), len(ids))
    starts = _word_starts(best_selectors, bounds)
    escaped = np.flatnonzero(ids >= ESCAPE_THRESHOLD)
    slots = ids.astype(np.int32)
    slots[escaped] = -1

    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for rows, count, width in _group_by_selector(selectors):
        first = starts[rows]
        payload = np.zeros(len(rows), np.int64)
        for slot in range(count):
            payload |= (
                slots[first + slot].astype(np.int64) & (1 << width) - 1
            ) << slot * width
        words[rows] |= payload.view(np.uint64)
    offsets = np.column_stack(
        [bounds, starts.searchsorted(bounds), escaped.searchsorted(bounds)]
    )
    return EncodedIds(words, ids[escaped], offsets)


def decode(encoded: EncodedIds, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``, decoding only the blocks that contain them."""
    bounds = encoded.offsets[:, 0]
    stop = bounds[-1] if stop is None else stop
    first_id, first_word, first_escape = encoded.offsets[
        bounds.searchsorted(start, "right") - 1
    ]
    last_id, last_word, last_escape = encoded.offsets[bounds.searchsorted(stop)]

    words = encoded.words[first_word:last_word]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(last_id - first_id, np.uint32)
    for rows, count, width in _group_by_selector(selectors):
        first = starts[rows]
        payload = words[rows]
        mask = (1 << width) - 1
        for slot in range(count):
            values = payload >> slot * width & mask
            values[values == mask] = ESCAPE_THRESHOLD
            ids[first + slot] = values
    ids[ids == ESCAPE_THRESHOLD] = encoded.escapes[first_escape:last_escape]
    return ids[start - first_id : stop - first_id]


def concatenate(parts: Sequence[EncodedIds]) -> EncodedIds:
    """Concatenate encoded sequences without decoding them."""
    sizes = [
        np.zeros((1, 3), np.int64),
        *(np.diff(part.offsets, axis=0) for part in parts),
    ]
    return EncodedIds(
        np.concatenate([part.words for part in parts]),
        np.concatenate([part.escapes for part in parts]),
        np.concatenate(sizes).cumsum(axis=0),
    )


def _best_selectors(ids: np.ndarray, block_size: int) -> np.ndarray:
    """Return the densest valid selector for a word starting at each position."""
    limits = np.clip((1 << WIDTHS) - 1, 1, ESCAPE_THRESHOLD)
    densest_by_id = np.repeat(
        np.arange(len(WIDTHS), dtype=np.uint8), np.diff(limits, prepend=0)
    )
    required = np.append(densest_by_id, np.uint8(_ONE_BIT_SELECTOR))[
        np.minimum(ids, ESCAPE_THRESHOLD)
    ]
    remaining = np.minimum(np.arange(block_size, 0, -1), COUNTS[0]).astype(np.uint8)
    remaining = np.resize(remaining, len(ids))

    best = np.full(len(ids), len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        # Extend the sliding-window maximum in `required` to cover this selector's id count.
        growth = COUNTS[selector] - COUNTS[selector + 1]
        required = np.maximum(required[:-growth], required[growth:])
        fits = (required <= selector) & (
            remaining[: len(required)] >= int(COUNTS[selector])
        )
        if not fits.any():
            break
        best[: len(fits)] -= fits
    return best


def _word_starts(best_selectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the start position of each word, advancing all blocks by one word per iteration."""
    is_start = np.zeros(len(best_selectors), bool)
    cursors, ends = bounds[:-1], bounds[1:]
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + COUNTS[best_selectors[cursors]]
        active = cursors < ends
        cursors, ends = cursors[active], ends[active]
    return np.flatnonzero(is_start)


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, ids per word, bits per id) for each used selector with a payload."""
    return [
        (
            np.flatnonzero(selectors == selector),
            int(COUNTS[selector]),
            int(WIDTHS[selector]),
        )
        for selector in np.flatnonzero(np.bincount(selectors)).tolist()
        if WIDTHS[selector]
    ]
