"""NumPy forward and backward passes over one mini-batch, for the layers that Spark ML lacks.

Each layer returns its output and a backward function that maps the output gradient to the input gradient. Trainable
layers also store their weight gradient in `gradients`. The last row of each weight matrix is the bias.
"""

import numpy as np

# Klambauer et al., "Self-normalizing neural networks", 2017.
SELU_SCALE = 1.0507009873554805
SELU_ALPHA = 1.6732632423543772
SELU_FLOOR = -SELU_SCALE * SELU_ALPHA
# During backpropagation through time, vanishing gradients become subnormal floats, which are much slower on CPUs.
# Flush them to zero within this factor of the subnormal range, where they are already too small to affect any sum.
FADED_MARGIN = 2.0**50
STEPS_BETWEEN_FLUSHES = 4


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def linear(
    x: np.ndarray, weights: dict, gradients: dict, name: str, is_first: bool = False
):
    """Apply a fully connected layer. `is_first` skips the input gradient, which the first layer does not need."""
    matrix = weights[name]

    def backward(gradient):
        gradients[name] = d_matrix = np.empty(matrix.shape, np.result_type(x, gradient))
        np.matmul(x.T, gradient, out=d_matrix[:-1])
        d_matrix[-1] = gradient.sum(axis=0)
        return None if is_first else gradient @ matrix[:-1].T

    return x @ matrix[:-1] + matrix[-1], backward


def relu(x: np.ndarray):
    return np.maximum(x, 0), lambda gradient: gradient * (x > 0)


def selu(x: np.ndarray):
    out = SELU_SCALE * np.maximum(x, 0) - SELU_FLOOR * np.expm1(np.minimum(x, 0))
    return out, lambda gradient: gradient * np.where(
        x > 0, SELU_SCALE, out - SELU_FLOOR
    )


def dropout(x: np.ndarray, rate: float, random: np.random.Generator | None):
    """Apply inverted dropout. This is a no-op at inference time, when `random` is None."""
    mask = (
        (random.random(x.shape) >= rate).astype(x.dtype) / (1 - rate) if random else 1
    )
    return x * mask, lambda gradient: gradient * mask


def alpha_dropout(x: np.ndarray, rate: float, random: np.random.Generator | None):
    """Set dropped units to SELU's negative saturation value, preserving mean and variance."""
    scale = (
        (1 - rate) * ((1 - rate) * (1 + rate * SELU_FLOOR**2)) ** -0.5 if random else 1
    )
    masked, backward = dropout(x - SELU_FLOOR, rate, random)
    return scale * (masked + SELU_FLOOR), lambda gradient: backward(scale * gradient)


def lstm_step(from_word: np.ndarray, from_state: np.ndarray, memory: np.ndarray):
    units = memory.shape[1]
    preactivation = from_word + from_state
    gates = sigmoid(preactivation[:, :-units])
    candidate = np.tanh(preactivation[:, -units:])
    forget_gate = gates[:, :units]
    input_gate = gates[:, units:-units]
    output_gate = gates[:, -units:]
    new_memory = forget_gate * memory + input_gate * candidate
    tanh_memory = np.tanh(new_memory)

    def backward(d_state, d_memory):
        d_memory = d_memory + d_state * output_gate * (1 - tanh_memory**2)
        d_gates = (
            np.hstack([d_memory * memory, d_memory * candidate, d_state * tanh_memory])
            * gates
            * (1 - gates)
        )
        d_preactivation = np.hstack(
            [d_gates, d_memory * input_gate * (1 - candidate**2)]
        )
        return d_preactivation, d_preactivation, d_memory * forget_gate

    return output_gate * tanh_memory, new_memory, backward


def gru_step(from_word: np.ndarray, from_state: np.ndarray, memory: np.ndarray):
    units = memory.shape[1]
    gates = sigmoid(from_word[:, :-units] + from_state[:, :-units])
    state_projection = from_state[:, -units:]
    update_gate = gates[:, :units]
    reset_gate = gates[:, units:]
    candidate = np.tanh(from_word[:, -units:] + reset_gate * state_projection)
    new_state = candidate + update_gate * (memory - candidate)

    def backward(d_state, d_memory):
        d_out = d_state + d_memory
        d_candidate = d_out * (1 - update_gate) * (1 - candidate**2)
        d_gates = (
            np.hstack([d_out * (memory - candidate), d_candidate * state_projection])
            * gates
            * (1 - gates)
        )
        return (
            np.hstack([d_gates, d_candidate]),
            np.hstack([d_gates, d_candidate * reset_gate]),
            d_out * update_gate,
        )

    return new_state, new_state, backward


# Cell type -> (step function, weight columns per unit). The first column block is the forget (GRU: update) gate.
CELLS = {"lstm": (lstm_step, 4), "gru": (gru_step, 3)}


def run_recurrent_layer(
    sequences: list[np.ndarray], weights: dict, gradients: dict, name: str, cell: str
):
    """Compute the final hidden state of each sequence of word vectors. Sequences must be sorted longest first.

    Sequences are packed: each time step processes only those still active, so no work is spent on padding.
    """
    cell_step, columns_per_unit = CELLS[cell]
    units = weights[name].shape[1] // columns_per_unit
    state_weights, input_weights, bias = np.split(weights[name], [units, -1])
    positions = np.concatenate([np.arange(len(sequence)) for sequence in sequences])
    inputs = np.concatenate(sequences)[np.argsort(positions, kind="stable")]
    input_proj = inputs @ input_weights + bias
    prev_states = np.empty((len(inputs), units), inputs.dtype)
    state, memory = np.zeros((2, len(sequences), units), inputs.dtype)
    start, steps = 0, []
    for active in np.bincount(positions).tolist():
        span, start = slice(start, start + active), start + active
        prev_states[span] = state[:active]
        state[:active], memory, grad_fn = cell_step(
            input_proj[span], prev_states[span] @ state_weights, memory[:active]
        )
        steps.append((active, span, grad_fn))

    def backward(gradient):
        d_state = gradient.copy()
        d_memory = np.zeros_like(gradient)
        d_input_proj = np.zeros_like(input_proj)
        d_state_proj = np.zeros_like(input_proj)
        flush_threshold = np.finfo(gradient.dtype).tiny * FADED_MARGIN
        vanished = 0
        for step_index, (active, span, grad_fn) in enumerate(reversed(steps)):
            if active > vanished and step_index % STEPS_BETWEEN_FLUSHES == 0:
                for recurrent_gradient in (d_state, d_memory):
                    recurrent_gradient[np.abs(recurrent_gradient) < flush_threshold] = 0
                vanished = (
                    0 if d_state[:active].any() or d_memory[:active].any() else active
                )
            if active == vanished:
                continue
            d_input_proj[span], d_state_proj[span], d_memory[:active] = grad_fn(
                d_state[:active], d_memory[:active]
            )
            d_state[:active] = d_state_proj[span] @ state_weights.T
        gradients[name] = np.vstack(
            [
                prev_states.T @ d_state_proj,
                inputs.T @ d_input_proj,
                d_input_proj.sum(axis=0),
            ]
        )

    return state, backward
