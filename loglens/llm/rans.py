"""Range asymmetric numeral coding of token ids with one static frequency table.

A block of ids is coded in ``LANES`` interleaved lanes, so numpy handles one id of
every lane at a time. The state of all lanes is kept at regular steps: these
*checkpoints* let the segments between them be decoded apart from each other.
"""

from __future__ import annotations

import numpy as np

LANES = 256
SCALE_BITS = 20
SEGMENT_STEPS = 256
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_MASK = np.uint64((1 << SCALE_BITS) - 1)


class FrequencyTable:
    """Shares of the ids, scaled to a sum of 2**SCALE_BITS; every id that occurs gets one at least."""

    def __init__(self, counts: np.ndarray):
        total = 1 << SCALE_BITS
        seen = counts > 0
        if int(seen.sum()) > total:
            raise ValueError(f"more than {total} distinct ids")
        spare = total - int(seen.sum())
        shares = np.floor(counts / max(1, counts.sum()) * spare).astype(np.int64) + seen
        if seen.any():
            shares[int(np.argmax(counts))] += total - int(shares.sum())
        self.share = shares.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(shares)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(shares), dtype=np.uint32), shares)


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[list[bytes], list[bytes]]:
    """The lane states at the start of each segment, and the words of each segment."""
    state = np.full(LANES, _LOW, np.uint64)
    steps = -(-len(ids) // LANES)
    states, segments, words = [], [], []
    for step in range(steps - 1, -1, -1):
        symbols = ids[step * LANES:(step + 1) * LANES]
        lanes = state[:len(symbols)]
        share = table.share[symbols]
        full = lanes >= share << np.uint64(63 - SCALE_BITS)
        words.append(lanes[full].astype("<u4"))
        lanes[full] >>= _WORD
        turns = lanes // share
        lanes[:] = (turns << _SCALE) + (lanes - turns * share) + table.start[symbols]
        if step % SEGMENT_STEPS == 0:
            states.append(state.astype("<u8").tobytes())
            segments.append(np.concatenate(words[::-1]).tobytes())
            words = []
    return states[::-1], segments[::-1]


def decode_segment(state: bytes, words: bytes, count: int, table: FrequencyTable) -> np.ndarray:
    """The ``count`` ids of one segment, from its checkpoint and its own words alone."""
    lanes_state = np.frombuffer(state, "<u8").astype(np.uint64)
    source = np.frombuffer(words, "<u4")
    out = np.empty(count, np.uint32)
    at = 0
    for begin in range(0, count, LANES):
        size = min(LANES, count - begin)
        lanes = lanes_state[:size]
        slot = lanes & _MASK
        symbols = table.symbol[slot]
        out[begin:begin + size] = symbols
        lanes[:] = table.share[symbols] * (lanes >> _SCALE) + slot - table.start[symbols]
        low = lanes < _LOW
        used = int(np.count_nonzero(low))
        lanes[low] = (lanes[low] << _WORD) | source[at:at + used]
        at += used
    return out


def decode(states: list[bytes], segments: list[bytes], count: int,
           table: FrequencyTable) -> np.ndarray:
    """All ids of a block, segment by segment."""
    size = LANES * SEGMENT_STEPS
    parts = [decode_segment(state, words, min(size, count - k * size), table)
             for k, (state, words) in enumerate(zip(states, segments, strict=True))]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)
