import numpy as np
import pytest

from castnet.llm.recurrent import layer_gradients, new_layer, random_matrix, run_layer


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = new_layer(rng, inputs=3, hidden=4)
    inputs = random_matrix(rng, 6, 3, 2)
    d_outputs = random_matrix(rng, 6, 8, 2)
    tape = []
    run_layer(weights, inputs, tape)
    gradients, d_inputs = layer_gradients(weights, tape, d_outputs)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            original, losses = values[index], []
            for delta in (0.01, -0.01):
                values[index] = original + delta
                losses.append(float((run_layer(weights, inputs) * d_outputs).sum()))
            values[index] = original
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 0.02, abs=1e-3
            )


def test_forward_direction_ignores_future_inputs_and_backward_ignores_past():
    rng = np.random.default_rng(1)
    weights = new_layer(rng, inputs=3, hidden=4)
    inputs = random_matrix(rng, 5, 3, 1)
    baseline = run_layer(weights, inputs)
    inputs[2] += 1
    changed = (run_layer(weights, inputs) != baseline).reshape(5, 2, 4).any(axis=2)
    assert changed.T.tolist() == [[0, 0, 1, 1, 1], [1, 1, 1, 0, 0]]
