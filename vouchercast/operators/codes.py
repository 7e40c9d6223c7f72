"""Quantise feature vectors to about one byte per feature, to reduce shuffle size.

Each row has its own power-of-two scale, and features are stored as integer multiples of it. The few
features that are far larger, such as epoch timestamps, are *escaped*: stored separately as doubles.
Lossless (exact) encoding also escapes any feature that is not a multiple of the scale, although
small counts are. Lossy encoding rounds those features instead, which matters for synthetic rows,
whose counts are fractional.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CODE_TYPE = "struct<levels: binary, escapes: binary>"

# A row uses the smallest scale at which all but this many of its features fit in a byte.
WIDE_FEATURES = 8
# Encoding makes several copies of its input, so rows are processed in chunks of this size.
ROWS_PER_STEP = 256

_LEVEL_BITS = 7
_ESCAPE = -(1 << _LEVEL_BITS)


def encode(features: np.ndarray, exact: bool = True) -> pa.StructArray:
    """Encode each row. The first byte of ``levels`` is the exponent of the row's scale."""
    chunks = np.split(features, range(ROWS_PER_STEP, len(features), ROWS_PER_STEP))
    return pa.concat_arrays([_encode(chunk, exact) for chunk in chunks])


def _encode(features: np.ndarray, exact: bool) -> pa.StructArray:
    cutoff_rank = max(features.shape[1] - 1 - WIDE_FEATURES, 0)
    cutoff_magnitudes = np.partition(np.abs(features), cutoff_rank, axis=1)[
        :, [cutoff_rank]
    ]
    exponents = (np.frexp(cutoff_magnitudes)[1] - _LEVEL_BITS).clip(_ESCAPE, ~_ESCAPE)
    scales = np.exp2(exponents)
    levels = np.rint(features / scales)
    is_escaped = ~(np.abs(levels) <= ~_ESCAPE)
    if exact:
        is_escaped |= levels * scales != features
    levels[is_escaped] = _ESCAPE
    packed = np.hstack([exponents, levels], dtype=np.int8, casting="unsafe")
    byte_lengths = np.full(len(packed), packed.shape[1])
    fields = _to_binary_array(packed, byte_lengths), _to_binary_array(
        features[is_escaped], 8 * is_escaped.sum(axis=1)
    )
    return pa.StructArray.from_arrays(fields, ["levels", "escapes"])


def decode(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a non-empty column of codes into a feature matrix."""
    packed = np.frombuffer(_concat_field_bytes(codes, "levels"), np.int8).reshape(
        len(codes), -1
    )
    exponents, levels = packed[:, :1], packed[:, 1:]
    features = levels * np.exp2(exponents, dtype=float)
    features[levels == _ESCAPE] = np.frombuffer(_concat_field_bytes(codes, "escapes"))
    return features


def count_escapes(codes: pa.Array) -> np.ndarray:
    """Count the features in each code that are stored separately as doubles."""
    return np.asarray(pc.binary_length(pc.struct_field(codes, "escapes"))) // 8


def _to_binary_array(values: np.ndarray, byte_lengths: np.ndarray) -> pa.BinaryArray:
    offsets = np.cumulative_sum(byte_lengths, dtype=np.int32, include_initial=True)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(byte_lengths), buffers)


def _concat_field_bytes(codes: pa.Array | pa.ChunkedArray, field: str) -> bytes:
    return b"".join(pc.struct_field(codes, field).to_numpy(zero_copy_only=False))
