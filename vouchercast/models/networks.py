"""Forward and backward passes over one batch, for networks with a single sigmoid output.

A layer is a dict with a ``kernel`` and a ``bias``. A dense layer applies the sigmoid activation.
An LSTM layer (Hochreiter and Schmidhuber, 1997) also has a ``recurrent_kernel``, and its columns
form four blocks: input gate, forget gate, candidate and output gate. LSTM layers come first, and
the last one outputs only its final time step. Internally, the batch dimension is the last axis,
which keeps each gate contiguous in memory.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
from numpy.typing import DTypeLike

Layer = dict[str, np.ndarray]
BackwardFn = Callable[[np.ndarray], tuple[np.ndarray, Layer]]

_CACHE_LINE_BYTES = 64


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the sigmoid ``1 / (1 + exp(-x))`` without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the element-wise binary cross-entropy from logits, using the natural logarithm."""
    return np.maximum(logits, 0) - labels * logits + np.log1p(np.exp(-np.abs(logits)))


def init_layers(
    inputs: int,
    lstm_units: Sequence[int],
    dense_units: Sequence[int],
    rng: np.random.Generator,
) -> list[Layer]:
    """Initialise LSTM and dense layers of the given sizes, followed by the output layer."""

    def glorot_uniform(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.uniform(-1, 1, (fan_in, fan_out)) * np.sqrt(6 / (fan_in + fan_out))

    layers = []
    for units in lstm_units:
        unit_forget_bias = np.repeat([0.0, 1.0, 0.0, 0.0], units)
        kernel = glorot_uniform(inputs, 4 * units)
        recurrent_kernel = glorot_uniform(units, 4 * units)
        layers.append(
            {
                "kernel": kernel,
                "recurrent_kernel": recurrent_kernel,
                "bias": unit_forget_bias,
            }
        )
        inputs = units
    for units in [*dense_units, 1]:
        layers.append(
            {"kernel": glorot_uniform(inputs, units), "bias": np.zeros(units)}
        )
        inputs = units
    return layers


def compute_logits(layers: Sequence[Layer], inputs: np.ndarray) -> np.ndarray:
    """Return the log-odds of label 1 for inputs shaped (batch, features) or (batch, steps, features)."""
    return _forward(layers, inputs, learning=False)[0]


def logits_by_pass(layers: Sequence[Layer], passes: Iterable[np.ndarray]) -> np.ndarray:
    """Run :func:`compute_logits` over many batches in double precision.

    Only one time step of one batch is held in memory at a time.
    """
    lstm_weights = [
        _pack_gate_weights(layer) for layer in layers if "recurrent_kernel" in layer
    ]
    if lstm_weights:
        passes = (_run_stacked_lstm(lstm_weights, inputs) for inputs in passes)
    with np.errstate(over="ignore"):
        return np.concatenate(
            [compute_logits(layers[len(lstm_weights) :], inputs) for inputs in passes]
        )


def gradients(
    layers: Sequence[Layer], inputs: np.ndarray, labels: np.ndarray
) -> list[Layer]:
    """Return the gradients of the mean cross-entropy, with the same structure as ``layers``."""
    logits, backward_fns = _forward(layers, inputs, learning=True)
    grad_output = ((logistic(logits) - labels) / len(labels))[None].astype(inputs.dtype)
    layer_grads = []
    for backward in reversed(backward_fns):
        grad_output, layer_grad = backward(grad_output)
        layer_grads.append(layer_grad)
    return layer_grads[::-1]


def _forward(
    layers: Sequence[Layer], inputs: np.ndarray, learning: bool
) -> tuple[np.ndarray, list[BackwardFn]]:
    activations = np.moveaxis(inputs, 0, -1)
    backward_fns = []
    for layer in layers:
        if "recurrent_kernel" in layer:
            activations, backward = _lstm_forward(layer, activations, learning)
        else:
            last_step = activations[-1] if activations.ndim == 3 else activations
            activations, backward = _dense_forward(
                layer, last_step, squash=layer is not layers[-1]
            )
        backward_fns.append(backward)
    return activations[0], backward_fns


def _dense_forward(
    layer: Layer, inputs: np.ndarray, squash: bool
) -> tuple[np.ndarray, BackwardFn]:
    output = layer["kernel"].T @ inputs + layer["bias"][:, None]
    if squash:
        output = 0.5 + 0.5 * np.tanh(0.5 * output)

    def backward(grad: np.ndarray) -> tuple[np.ndarray, Layer]:
        if squash:
            grad = grad * output * (1 - output)
        return layer["kernel"] @ grad, {
            "kernel": inputs @ grad.T,
            "bias": grad.sum(axis=1),
        }

    return output, backward


def _lstm_forward(
    layer: Layer, inputs: np.ndarray, learning: bool
) -> tuple[np.ndarray, BackwardFn]:
    (num_steps, input_dim, batch_size), dtype = inputs.shape, inputs.dtype
    units = len(layer["recurrent_kernel"])
    one = np.array(1, dtype)
    half = np.array(0.5, dtype)
    weights = np.vstack([layer["kernel"], layer["recurrent_kernel"], layer["bias"]])
    # sigmoid(x) = (1 + tanh(x / 2)) / 2, so a single tanh call covers all four blocks.
    scaled_weights = (weights * np.repeat([half, half, one, half], units)).T

    # Step t multiplies the weights by concat_inputs[t]: its input, the previous hidden state and
    # a constant 1 for the bias.
    concat_inputs = np.empty((num_steps + 1, input_dim + units + 1, batch_size), dtype)
    (
        concat_inputs[:-1, :input_dim],
        concat_inputs[0, input_dim:],
        concat_inputs[:, -1],
    ) = (inputs, 0, 1)
    outputs = concat_inputs[1:, input_dim:-1]
    # Each step caches its four gate blocks, its cell state and the tanh of its cell state.
    cache = _aligned_empty(
        num_steps if learning else 1, 6, units, batch_size, dtype=dtype
    )
    cell = 0
    gate_blocks = cache.reshape(len(cache), 6 * units, batch_size)[:, : 4 * units]
    for step in range(num_steps):
        input_gate, forget_gate, candidate, output_gate, new_cell, cell_tanh = cache[
            step % len(cache)
        ]
        gates = np.matmul(
            scaled_weights, concat_inputs[step], out=gate_blocks[step % len(cache)]
        )
        np.tanh(gates, out=gates)
        for block in (gates[: 2 * units], output_gate):
            block += one
            block *= half
        cell = np.multiply(forget_gate, cell, out=new_cell)
        cell += np.multiply(input_gate, candidate, out=cell_tanh)
        np.multiply(output_gate, np.tanh(cell, out=cell_tanh), out=outputs[step])

    def backward(grad: np.ndarray) -> tuple[np.ndarray, Layer]:
        grad_inputs = _backprop_through_time(weights[:-1], cache, grad)
        grad_w = _sum_weight_gradients(concat_inputs[-2::-1], gate_blocks[::-1])
        layer_grad = {
            "kernel": grad_w[:input_dim],
            "recurrent_kernel": grad_w[input_dim:-1],
            "bias": grad_w[-1],
        }
        return grad_inputs, layer_grad

    return outputs, backward


def _backprop_through_time(
    weights: np.ndarray, cache: np.ndarray, grad: np.ndarray
) -> np.ndarray:
    """Overwrite an LSTM's cached gate blocks with their gradients, and return the input gradients."""
    (num_steps, _, units, batch_size), dtype = cache.shape, cache.dtype
    grad_outputs = grad if grad.ndim == 3 else [*[0] * (num_steps - 1), grad]
    one = np.array(1, dtype)
    grad_concat = _aligned_zeros(len(weights), batch_size, dtype=dtype)
    grad_inputs = np.empty((num_steps, len(weights) - units, batch_size), dtype)
    grad_cell, factors = (
        _aligned_zeros(*n, units, batch_size, dtype=dtype) for n in ([], [4])
    )
    input_factor, forget_factor, candidate_factor, output_factor = factors
    for step in reversed(range(num_steps)):
        (input_gate, forget_gate, candidate, output_gate, _, cell_tanh), gates = (
            cache[step],
            cache[step, :4],
        )
        np.add(grad_outputs[step], grad_concat[-units:], out=output_factor)
        output_factor *= output_gate
        np.subtract(
            one, np.multiply(cell_tanh, cell_tanh, out=forget_factor), out=forget_factor
        )
        grad_cell += np.multiply(forget_factor, output_factor, out=forget_factor)
        output_factor *= cell_tanh
        np.multiply(
            np.multiply(grad_cell, input_gate, out=candidate_factor),
            candidate,
            out=input_factor,
        )
        grad_cell *= forget_gate
        np.multiply(grad_cell, cache[step - 1, 4] if step else 0, out=forget_factor)
        candidate *= candidate
        np.multiply(np.subtract(one, gates, out=gates), factors, out=gates)
        grad_inputs[step] = np.matmul(
            weights, gates.reshape(-1, batch_size), out=grad_concat
        )[:-units]
    return grad_inputs


def _sum_weight_gradients(
    concat_inputs: np.ndarray, gate_grads: np.ndarray
) -> np.ndarray:
    """Sum ``concat_inputs[t] @ gate_grads[t].T`` over all time steps.

    Each product is split into chunks small enough that BLAS does not copy its operands.
    """
    (_, width, batch_size), items_per_line = (
        concat_inputs.shape,
        _CACHE_LINE_BYTES // concat_inputs.itemsize,
    )
    num_chunks = math.gcd(gate_grads.shape[1], 8)
    padded_width = math.ceil(width / items_per_line) * items_per_line
    padded_inputs = _aligned_zeros(batch_size, padded_width, dtype=concat_inputs.dtype)
    total, product = _aligned_zeros(
        2,
        num_chunks,
        gate_grads.shape[1] // num_chunks,
        padded_width,
        dtype=concat_inputs.dtype,
    )
    for step_inputs, step_grads in zip(concat_inputs, gate_grads):
        padded_inputs[:, :width] = step_inputs.T
        total += np.matmul(
            step_grads.reshape(num_chunks, -1, batch_size), padded_inputs, out=product
        )
    return total.reshape(-1, padded_width).T[:width]


def _pack_gate_weights(layer: Layer) -> np.ndarray:
    """Group an LSTM layer's weights by block, negating the gate weights for ``1 + exp(-x)``.

    Each block is split in half where possible, so that its products are small enough that BLAS
    does not copy the operands.
    """
    weights = np.vstack([layer["kernel"], layer["recurrent_kernel"], layer["bias"]])
    units = len(layer["recurrent_kernel"])
    signed_weights = np.ascontiguousarray(
        (weights * np.repeat([-1.0, -1.0, 1.0, -1.0], units)).T
    )
    return signed_weights.reshape(4, math.gcd(units, 2), -1, len(weights))


def _aligned_empty(*shape: int, dtype: DTypeLike = float) -> np.ndarray:
    """Allocate an uninitialised array aligned to a cache line, for much faster SIMD reads."""
    num_bytes = np.dtype(dtype).itemsize * math.prod(shape)
    buffer = np.empty(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:num_bytes]
        .view(dtype)
        .reshape(shape)
    )


def _aligned_zeros(*shape: int, dtype: DTypeLike = float) -> np.ndarray:
    zeros = _aligned_empty(*shape, dtype=dtype)
    zeros.fill(0)
    return zeros


def _run_stacked_lstm(lstm_weights: list[np.ndarray], inputs: np.ndarray) -> np.ndarray:
    """Run stacked LSTM layers one time step at a time, and return the final hidden state."""
    steps = np.moveaxis(inputs, 0, -1)
    for gate_weights in lstm_weights:
        steps = _iter_lstm_outputs_in_place(gate_weights, steps, len(inputs))
    *_, last_output = steps
    return last_output.T


def _iter_lstm_outputs_in_place(
    gate_weights: np.ndarray, steps: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Yield each time step's output in the same reused buffer, computing one gate at a time.

    An overflow in ``exp`` saturates the affected gate at 0.
    """
    (w_input, w_forget, w_candidate, w_output), (_, *unit_shape, width) = (
        gate_weights,
        gate_weights.shape,
    )
    concat_inputs = _aligned_zeros(width, batch_size)
    one = np.array(1.0)
    cell, gate, tanh_buffer = _aligned_zeros(3, *unit_shape, batch_size)
    input_buffer, output = np.split(concat_inputs[:-1], [-math.prod(unit_shape)])
    concat_inputs[-1], output_chunks = 1, output.reshape(cell.shape)

    def sigmoid_denominator(weights: np.ndarray) -> np.ndarray:
        return np.add(
            np.exp(np.matmul(weights, concat_inputs, out=gate), out=gate), one, out=gate
        )

    for step_inputs in steps:
        input_buffer[:] = step_inputs
        np.tanh(np.matmul(w_candidate, concat_inputs, out=tanh_buffer), out=tanh_buffer)
        tanh_buffer /= sigmoid_denominator(w_input)
        cell /= sigmoid_denominator(w_forget)
        cell += tanh_buffer
        np.divide(
            np.tanh(cell, out=tanh_buffer),
            sigmoid_denominator(w_output),
            out=output_chunks,
        )
        yield output
