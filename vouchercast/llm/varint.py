"""Stream VByte: variable-length integers with separate control bytes (Lemire et al., 2018).

Each 32-bit value takes one to four little-endian data bytes. Its length minus one is stored in two
bits of a control byte. Each control byte describes four values, starting from the lowest bits.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Lookup tables by control byte: the lengths of its four values, and which of 16 bytes are stored.
_LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return -(-count // 4)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values as control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    extra_bytes = np.zeros(4 * control_size(len(values)), np.uint8)
    for max_value in (0xFF, 0xFFFF, 0xFFFFFF):
        extra_bytes[: len(values)] += values > max_value
    control = sum(extra_bytes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    return control, values.view(np.uint8)[_get_byte_mask(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` values, using the control bytes to look up each data byte's position."""
    byte_mask = _get_byte_mask(control, count)
    if len(control) != control_size(count) or np.count_nonzero(byte_mask) != len(data):
        raise ValueError("the control bytes do not describe the data bytes")
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[byte_mask] = data
    return values


def _get_byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count]
