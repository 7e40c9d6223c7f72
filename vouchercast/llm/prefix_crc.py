"""Compute the CRC-32 of any substring from the prefix CRCs at its start and end.

A zero-initialized CRC register is linear over GF(2): ``crc(a + b)`` is ``crc(b)`` xor ``crc(a)``
shifted through ``len(b)`` zero bytes. Shifting the shorter prefix therefore cancels it out of the
longer one, at a cost logarithmic in the substring's length.
"""

import numpy as np

# The CRC-32 (IEEE 802.3) generator polynomial, in reflected bit order.
POLYNOMIAL = 0xEDB88320

_DIGIT_BITS = 6
_RADIX = 1 << _DIGIT_BITS
_LANE_BYTES = _RADIX


class CrcShiftTable:
    """Lookup tables that advance CRC registers through zero bytes, one step per run-length digit.

    Each digit position has a table indexed by digit, register byte index and byte value.
    """

    def __init__(self) -> None:
        byte_table = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            byte_table = byte_table >> 1 ^ (byte_table & 1) * POLYNOMIAL
        self._byte_table = byte_table
        self._tables: list[np.ndarray] = []

    def feed(self, registers: np.ndarray, byte_values: np.ndarray | int) -> np.ndarray:
        """Update each register with one input byte."""
        return self._byte_table.take((registers ^ byte_values) & 0xFF) ^ registers >> 8

    def shift(self, registers: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Advance each register by the corresponding number of zero bytes in ``lengths``."""
        for digit_index in range(
            -(-int(np.max(lengths, initial=0)).bit_length() // _DIGIT_BITS)
        ):
            table = self._table(digit_index)
            offset = (lengths >> digit_index * _DIGIT_BITS & _RADIX - 1) * 1024
            terms = [
                table.take(offset + 256 * i + (registers >> 8 * i & 0xFF))
                for i in range(4)
            ]
            registers = terms[0] ^ terms[1] ^ terms[2] ^ terms[3]
        return registers

    def _table(self, digit_index: int) -> np.ndarray:
        while len(self._tables) <= digit_index:
            stride = _RADIX ** len(self._tables)
            rows = [
                np.arange(256, dtype=np.uint32) << np.uint32([[0], [8], [16], [24]])
            ]
            while len(rows) < _RADIX:
                rows.append(self.feed(self.shift(rows[-1], stride - 1), 0))
            self._tables.append(np.ravel(rows))
        return self._tables[digit_index]


class PrefixCrcs:
    """The CRC of every prefix of a buffer, computed in a single pass.

    The buffer is split into short lanes that are scanned in parallel. Each lane's carry-in is then
    computed from the final registers of the preceding lanes with a doubling prefix scan.
    """

    def __init__(self, data: np.ndarray, shift_table: CrcShiftTable):
        self._shifts = shift_table
        padded = np.pad(data, (0, _LANE_BYTES - len(data) % _LANE_BYTES))
        bytes_by_offset = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        self._within = np.zeros((_LANE_BYTES + 1, bytes_by_offset.shape[1]), np.uint32)
        for offset, byte_values in enumerate(bytes_by_offset):
            self._within[offset + 1] = shift_table.feed(
                self._within[offset], byte_values
            )

        self._inherited = np.insert(self._within[-1, :-1], 0, 0)
        stride = 1
        while stride < len(self._inherited):
            self._inherited[stride:] ^= shift_table.shift(
                self._inherited[:-stride], stride * _LANE_BYTES
            )
            stride *= 2

    def crc32(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the standard CRC-32 of each byte range ``[start, end)``."""
        return ~(
            self._before(ends)
            ^ self._shifts.shift(~self._before(starts), ends - starts)
        )

    def _before(self, positions: np.ndarray) -> np.ndarray:
        lanes, offsets = np.divmod(positions, _LANE_BYTES)
        return (
            self._shifts.shift(self._inherited[lanes], offsets)
            ^ self._within[offsets, lanes]
        )
