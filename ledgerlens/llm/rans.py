"""Static range asymmetric numeral system (rANS) coding of token ids with numpy.

Symbols are dealt to interleaved lanes, one coder state each, so that all lanes advance by one
vector operation.  Encoding runs backwards and decoding forwards.  The lanes' states are kept
at regular steps; decoding can start at any of these checkpoints.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SCALE_BITS = 18
STEPS_PER_CHECKPOINT = 128
MAX_LANES = 1024
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_MASK = np.uint64((1 << SCALE_BITS) - 1)


class FrequencyTable:
    """Symbol frequencies scaled to a power of two; every counted symbol keeps at least 1."""

    def __init__(self, counts: np.ndarray) -> None:
        size = 1 << SCALE_BITS
        if np.count_nonzero(counts) > size:
            raise ValueError(f"more than {size} different symbols")
        present = counts > 0
        # One for each symbol, the rest in proportion, and what rounding leaves to the most frequent.
        shares = np.floor(counts * ((size - np.count_nonzero(present)) / max(1, counts.sum()))).astype(np.int64)
        scaled = np.where(present, 1 + shares, 0)
        scaled[counts.argmax()] += size - scaled.sum()
        self.frequency = scaled.astype(np.uint64)
        self.start = (np.cumsum(scaled) - scaled).astype(np.uint64)
        self.symbol = np.repeat(np.arange(scaled.size, dtype=np.uint32), scaled)
        self.filler = int(scaled.argmax())


@dataclass(frozen=True)
class Block:
    """One independently coded run of symbols."""

    symbols: int
    lanes: int
    words: bytes  # 32-bit words in reading order
    states: bytes  # 64-bit states of all lanes at each checkpoint
    positions: bytes  # 32-bit count of words read before each checkpoint


def encode(symbols: np.ndarray, table: FrequencyTable) -> Block:
    lanes = min(MAX_LANES, 1 << max(0, int(symbols.size // 64).bit_length() - 1)) if symbols.size else 1
    steps = -(-symbols.size // lanes)
    padded = np.full(steps * lanes, table.filler, np.int64)
    padded[: symbols.size] = symbols
    state, words, written = np.full(lanes, _LOW), [], 0
    states, positions = [], []
    for step in range(steps - 1, -1, -1):
        row = padded[step * lanes : (step + 1) * lanes]
        frequency = table.frequency[row]
        full = state >= frequency << np.uint64(63 - SCALE_BITS)
        out = state[full].astype(np.uint32)  # keeps the low half
        words.append(out)
        written += out.size
        state[full] >>= _WORD
        quotient = state // frequency
        state = (quotient << _SCALE) + (state - quotient * frequency) + table.start[row]
        if step % STEPS_PER_CHECKPOINT == 0:
            states.append(state.copy())
            positions.append(written)
    stream = np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)
    read = written - np.array(positions[::-1], np.int64)
    return Block(symbols.size, lanes, stream.tobytes(), b"".join(s.tobytes() for s in states[::-1]), read.astype(np.uint32).tobytes())


def decode(block: Block, table: FrequencyTable, start: int = 0, end: int | None = None) -> np.ndarray:
    """The block's symbols from ``start`` to ``end`` as 32-bit integers, read from the last checkpoint before them."""
    end, lanes = block.symbols if end is None else end, block.lanes
    if start >= end:
        return np.empty(0, np.uint32)
    checkpoint = start // lanes // STEPS_PER_CHECKPOINT
    first = checkpoint * STEPS_PER_CHECKPOINT
    steps = -(-end // lanes) - first
    words = np.frombuffer(block.words, np.uint32)
    state = np.frombuffer(block.states, np.uint64).reshape(-1, lanes)[checkpoint].copy()
    position = int(np.frombuffer(block.positions, np.uint32)[checkpoint])
    symbols = np.empty((steps, lanes), np.uint32)
    for step in range(steps):
        slot = state & _MASK
        row = table.symbol[slot.astype(np.int64)]
        symbols[step] = row
        state = table.frequency[row] * (state >> _SCALE) + slot - table.start[row]
        low = np.flatnonzero(state < _LOW)
        state[low] = (state[low] << _WORD) | words[position : position + low.size]
        position += low.size
    return symbols.ravel()[start - first * lanes : end - first * lanes]
