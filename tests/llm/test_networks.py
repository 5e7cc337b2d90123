"""Test linear-chain inference against brute-force enumeration, and gradients against finite differences."""

from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm import lstm, window_network
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.chains import forward_backward, viterbi


def test_forward_backward_and_viterbi_match_brute_force_on_variable_length_sequences():
    rng = np.random.default_rng(7)
    offsets = lengths_to_offsets([3, 0, 1, 5, 2, 5])
    emissions = 3 * rng.normal(size=(offsets[-1], 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    best_labels = []
    for start, end in pairwise(offsets):
        paths, positions = [
            np.array(path, int) for path in product(range(3), repeat=end - start)
        ], np.arange(start, end)
        weights = np.exp(
            [
                emissions[positions, path].sum()
                + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
        best_labels += paths[weights.argmax()].tolist()
    actual_marginals, actual_counts = forward_backward(emissions, transitions, offsets)
    assert actual_marginals == pytest.approx(
        marginals
    ) and actual_counts == pytest.approx(transition_counts)
    assert viterbi(emissions, transitions, offsets).tolist() == best_labels


def assert_gradients(weights, loss_fn, gradient_fn) -> None:
    rng, weights = np.random.default_rng(8), {
        name: values.astype(float) for name, values in weights.items()
    }
    gradients = gradient_fn(weights)
    for name, values in weights.items():
        step = 1e-6 * rng.normal(size=values.shape)
        loss_delta = loss_fn(weights | {name: values + step}) - loss_fn(
            weights | {name: values - step}
        )
        assert loss_delta == pytest.approx(
            2 * (gradients[name] * step).sum(), rel=1e-4
        ), name


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(9)
    characters = rng.integers(6, size=(7, 4))
    score_gradients = rng.normal(size=(7, 3, 4))
    assert_gradients(
        lstm.initial_weights(6, 3, 2, 5),
        lambda weights: (
            lstm.ForwardPass(weights, characters).scores * score_gradients
        ).sum(),
        lambda weights: lstm.ForwardPass(weights, characters, training=True).gradients(
            score_gradients
        ),
    )


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("scale", [1, 300], ids=["usual", "saturated"])
def test_lstm_forward_pass_matches_stepwise_reference(scale):
    weights = lstm.initial_weights(6, 3, 2, 5)
    characters = np.random.default_rng(11).integers(6, size=9)
    weights["gates"] *= scale
    expected = np.zeros((9, 3))
    for direction, positions in enumerate([range(9), reversed(range(9))]):
        hidden = cell = np.zeros(5)
        for pos in positions:
            preactivations = (
                weights["gates"][direction]
                @ np.r_[hidden, weights["embeddings"][characters[pos]], 1]
            )
            input_gate, forget_gate, output_gate = np.split(
                (1 + np.tanh(preactivations[:15])) / 2, 3
            )
            cell = forget_gate * cell + input_gate * np.tanh(preactivations[15:])
            hidden = output_gate * np.tanh(cell)
            expected[pos] += weights["output"][direction] @ hidden
    assert lstm.ForwardPass(weights, characters[:, None]).scores[
        :, :, 0
    ] == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("width", [3, 4])
def test_window_network_gradients_match_finite_differences(width):
    rng = np.random.default_rng(10)
    contexts = rng.integers(28, size=(2500, 4))
    tokens = rng.integers(20, size=2500)
    assert_gradients(
        window_network.initial_weights(1 + rng.random(27), 2, width, 5),
        lambda weights: -window_network.log_probabilities(
            weights, contexts, tokens
        ).sum(),
        lambda weights: window_network.gradients(weights, contexts, tokens),
    )


def test_window_network_is_normalized_and_context_excludes_target_and_other_documents():
    weights = window_network.initial_weights(np.arange(1, 9), 2, 3, 5)
    contexts = window_network.neighbours(
        np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]), weights
    )
    assert contexts.tolist() == [[8, 8, 2, 3], [8, 1, 3, 8], [1, 2, 8, 8], [8, 8, 8, 8]]
    log_probs = window_network.log_probabilities(
        weights, contexts[[1] * 8], np.arange(8)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)
