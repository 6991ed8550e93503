"""A bidirectional GRU layer (Cho et al., 2014), its backward pass, and the Adam optimiser.

Sequences have shape (time, feature, batch), so each time step operates on contiguous rows.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def random_matrix(
    rng: np.random.Generator, *shape: int, scale: float = 1.0
) -> np.ndarray:
    return (rng.standard_normal(shape) * scale / np.sqrt(shape[-1])).astype(np.float32)


def new_layer(rng: np.random.Generator, inputs: int, hidden: int) -> Weights:
    """Initialise GRU weights for both directions.

    `gates` applies to (state, input, 1), and `proposal` (the candidate state) to (input, 1, state).
    """
    return {
        "gates": random_matrix(rng, 2, 2 * hidden, hidden + inputs + 1),
        "proposal": random_matrix(rng, 2, hidden, inputs + 1 + hidden),
    }


def run_layer(
    weights: Weights, inputs: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Run the forward pass and return the hidden states of both directions at each position.

    If `tape` is given, append the activations needed by `layer_gradients` to it.
    """
    steps, input_dim, batch_size = inputs.shape
    hidden = weights["proposal"].shape[1]
    stacked = np.zeros((2, hidden + input_dim + 1 + hidden, batch_size), np.float32)
    state, x, bias, reset_state = np.split(
        stacked, [hidden, hidden + input_dim, -hidden], axis=1
    )
    bias[:] = 1
    gates = np.empty((2, 2 * hidden, batch_size), np.float32)
    candidate = np.empty_like(state)
    reset, update = np.split(gates, 2, axis=1)
    # Compute the sigmoid as (1 + tanh(x / 2)) / 2 to avoid overflow.
    half_gate_weights = weights["gates"] / 2
    states = np.empty((steps, 2 * hidden, batch_size), np.float32)
    for step in range(steps):
        x[0], x[1] = inputs[step], inputs[~step]
        np.tanh(
            np.matmul(half_gate_weights, stacked[:, :-hidden], out=gates), out=gates
        )
        gates += 1
        gates *= 0.5
        np.multiply(reset, state, out=reset_state)
        np.tanh(
            np.matmul(weights["proposal"], stacked[:, hidden:], out=candidate),
            out=candidate,
        )
        if tape is not None:
            tape.append((stacked.copy(), gates.copy(), candidate.copy()))
        candidate -= state
        candidate *= update
        state += candidate
        states[step, :hidden], states[~step, hidden:] = state
    return states


def layer_gradients(
    weights: Weights, tape: list, d_states: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the layer's weight and input gradients by backpropagation through time."""
    steps = len(tape)
    hidden = weights["proposal"].shape[1]
    batch_size = d_states.shape[2]
    input_dim = weights["proposal"].shape[2] - hidden - 1
    grads = {name: np.zeros_like(weights[name]) for name in ("gates", "proposal")}
    d_inputs = np.zeros((steps, input_dim, batch_size), np.float32)
    d_state = np.zeros((2, hidden, batch_size), np.float32)
    for step in reversed(range(steps)):
        stacked, gates, candidate = tape[step]
        state = stacked[:, :hidden]
        reset = gates[:, :hidden]
        update = gates[:, hidden:]
        d_state[0] += d_states[step, :hidden]
        d_state[1] += d_states[~step, hidden:]
        d_candidate = d_state * update * (1 - candidate**2)
        d_candidate_inputs = weights["proposal"].mT @ d_candidate
        d_reset_state = d_candidate_inputs[:, -hidden:]
        d_gates = np.concatenate(
            [d_reset_state * state, d_state * (candidate - state)], axis=1
        )
        d_gates *= gates * (1 - gates)
        d_gate_inputs = weights["gates"].mT @ d_gates
        grads["proposal"] += d_candidate @ stacked[:, hidden:].mT
        grads["gates"] += d_gates @ stacked[:, :-hidden].mT
        d_x = d_candidate_inputs[:, :input_dim] + d_gate_inputs[:, hidden:-1]
        d_inputs[step] += d_x[0]
        d_inputs[~step] += d_x[1]
        d_state = (
            d_state * (1 - update) + d_reset_state * reset + d_gate_inputs[:, :hidden]
        )
    return grads, d_inputs


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis, keepdims=True)


def table_gradient(
    table: np.ndarray, indices: np.ndarray, d_embeddings: np.ndarray
) -> np.ndarray:
    """Compute an embedding table's gradient by summing the gradients of its looked-up rows."""
    columns = [np.bincount(indices, column, len(table)) for column in d_embeddings.T]
    return np.stack(columns, axis=1, dtype=np.float32)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to zero over `steps`."""

    def __init__(self, weights: Weights, rate: float, steps: int):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._done = 0
        self._moments = {
            name: np.zeros((2, *w.shape), np.float32) for name, w in weights.items()
        }

    def step(self, grads: Weights) -> None:
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        learning_rate *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for name, grad in grads.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
