"""Static rANS (range asymmetric numeral systems) entropy coder with interleaved lanes.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014). Symbol ``i`` belongs
to lane ``i % n_lanes``. Every lane has a 64-bit state, and all lanes share one stream of 32-bit words, so advancing
all lanes takes only a few vectorized operations.
"""

import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

SCALE_BITS = 20

_N_SLOTS = 1 << SCALE_BITS
_WORD_BITS = np.uint64(32)
_STATE_LOWER_BOUND = np.uint64(1 << 32)
_SYMBOLS_PER_LANE = 1024


@dataclass(frozen=True, eq=False)
class FrequencyTable:
    """Symbol frequencies normalized to ``2 ** SCALE_BITS`` slots. A symbol with zero frequency cannot be encoded."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table that reserves one slot per observed symbol and allocates the rest in proportion to counts."""
        n_free_slots = _N_SLOTS - np.count_nonzero(counts)
        if n_free_slots < 0:
            raise ValueError(f"A table holds {_N_SLOTS} different symbols at most.")
        frequencies = (counts / max(counts.sum(), 1) * n_free_slots).astype(
            np.int64
        ) + (counts > 0)
        frequencies[counts.argmax()] += _N_SLOTS - frequencies.sum()
        return cls(frequencies.astype(np.uint64))

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        """Deserialize a table written by ``to_bytes``."""
        return cls(np.frombuffer(data, "<u4").astype(np.uint64))

    def to_bytes(self) -> bytes:
        """Serialize the frequencies as little-endian uint32."""
        return self.frequencies.astype("<u4").tobytes()

    @cached_property
    def checksum(self) -> int:
        """CRC-32 of the serialized table, used to identify it."""
        return zlib.crc32(self.to_bytes())

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols, returning the final lane states (where decoding starts) and the words in decoding order."""
        n_lanes = len(symbols) // _SYMBOLS_PER_LANE + 1
        states = np.full(n_lanes, _STATE_LOWER_BOUND)
        words = [np.empty(0, np.uint64)]
        for start in reversed(range(0, len(symbols), n_lanes)):
            step_symbols = symbols[start : start + n_lanes].astype(np.intp)
            active_states = states[: len(step_symbols)]
            frequencies = self.frequencies.take(step_symbols)
            if not frequencies.min():
                raise ValueError("A symbol has no slot in the frequency table.")
            renorm_lanes = np.flatnonzero(
                active_states >> np.uint64(64 - SCALE_BITS) >= frequencies
            )
            words.append(active_states[renorm_lanes])
            active_states[renorm_lanes] = words[-1] >> _WORD_BITS
            active_states += active_states // frequencies * (
                _N_SLOTS - frequencies
            ) + self._first_slots.take(step_symbols)
        return states, np.concatenate(words[::-1]).astype(np.uint32)

    def decode(
        self, states: np.ndarray, words: np.ndarray, n_symbols: int
    ) -> np.ndarray:
        """Decode ``n_symbols`` symbols from the states and words returned by ``encode``."""
        states = states.astype(np.uint64)
        symbols = np.empty(n_symbols, np.int32)
        n_read = 0
        for start in range(0, n_symbols, len(states)):
            active_states = states[: n_symbols - start]
            step_symbols = self._symbol_of_slot.take(
                active_states.view(np.int64) & _N_SLOTS - 1
            ).astype(np.intp)
            symbols[start : start + len(active_states)] = step_symbols
            active_states -= (active_states >> SCALE_BITS) * (
                _N_SLOTS - self.frequencies.take(step_symbols)
            ) + self._first_slots.take(step_symbols)
            renorm_lanes = np.flatnonzero(active_states < _STATE_LOWER_BOUND)
            active_states[renorm_lanes] = (
                active_states[renorm_lanes] << _WORD_BITS
                | words[n_read : n_read + len(renorm_lanes)]
            )
            n_read += len(renorm_lanes)
        return symbols

    @cached_property
    def _first_slots(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))
