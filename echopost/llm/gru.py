"""A bidirectional GRU for byte-level sequence labelling, trained by backpropagation through time.

Symbol arrays have shape (time, batch), so each time step processes many sequences at once.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding symbol. It closes the update gate, so the hidden state passes through unchanged.
PAD = 256
_CLOSED_GATE_LOGIT = -100.0

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))

# Adam's decay rates for the first and second moment estimates.
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.99


class Network(NamedTuple):
    """Network weights, or their gradients.

    Attributes:
        inputs: Input-to-hidden weights of shape (direction, gate, symbol, hidden).
        recurrent: Hidden-to-hidden weights of shape (direction, gate, hidden, hidden).
        outputs: Hidden-to-output weights of shape (direction, label, hidden).
        bias: Output bias of shape (label, 1).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class _StepActivations(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


def init_network(
    hidden_size: int, num_labels: int, rng: np.random.Generator
) -> Network:
    """Initialize random weights, biasing the update gates towards closed so that state is retained from the start."""
    w_input = rng.normal(0, 0.1, (2, 3, PAD + 1, hidden_size))
    w_input[:, _UPDATE] -= 0.5
    w_input[:, _UPDATE, PAD] = _CLOSED_GATE_LOGIT
    w_recurrent = rng.normal(
        0, 0.3 * hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
    )
    w_output = rng.normal(0, hidden_size**-0.5, (2, num_labels, hidden_size))
    return Network(
        *(
            weights.astype(np.float32)
            for weights in (w_input, w_recurrent, w_output, np.zeros((num_labels, 1)))
        )
    )


def predict_proba(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Return the label probabilities at each position, with shape (time, label, batch)."""
    return _probabilities(
        network,
        symbols,
        [_forward_pass(network, direction, symbols) for direction in range(2)],
    )


def compute_gradients(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradients of the mean cross-entropy loss over non-padding positions."""
    activations = [
        list(_forward_pass(network, direction, symbols)) for direction in range(2)
    ]
    grad_logits = _probabilities(network, symbols, activations)
    grad_logits -= labels[:, None] == np.arange(len(network.bias))[:, None]
    loss_mask = symbols != PAD
    grad_logits *= loss_mask[:, None] / max(loss_mask.sum(), 1)
    direction_grads = [
        _backpropagate(
            network,
            direction,
            symbols[order],
            activations[direction],
            grad_logits[order],
        )
        for direction, order in enumerate(_DIRECTIONS)
    ]
    return Network(
        *map(np.stack, zip(*direction_grads)), bias=grad_logits.sum((0, 2))[:, None]
    )


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Train the network in place with Adam, taking one step per batch of symbols and labels."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (batch, lr) in enumerate(zip(batches, learning_rates), 1):
        for weights, grad, m, v in zip(
            network, compute_gradients(network, *batch), first_moments, second_moments
        ):
            m += (1 - _ADAM_BETA1) * (grad - m)
            v += (1 - _ADAM_BETA2) * (grad**2 - v)
            denom = np.sqrt(v / (1 - _ADAM_BETA2**step)) + 1e-7
            weights -= lr * m / (1 - _ADAM_BETA1**step) / denom


def _forward_pass(
    network: Network, direction: int, symbols: np.ndarray
) -> Iterator[_StepActivations]:
    w_input = network.inputs[direction]
    w_recurrent = network.recurrent[direction]
    hidden = np.zeros((symbols.shape[1], w_recurrent.shape[-1]), w_recurrent.dtype)
    for step_symbols in symbols[_DIRECTIONS[direction]]:
        gates = w_input.take(step_symbols, axis=1, mode="clip")
        hidden_proj = hidden @ w_recurrent
        # The sigmoid is written as (1 + tanh) / 2, which NumPy computes several times faster.
        sigmoid_gates = gates[:_CANDIDATE]
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate = gates[_CANDIDATE]
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        next_hidden = candidate - hidden
        next_hidden *= gates[_UPDATE]
        next_hidden += hidden
        yield _StepActivations(hidden, gates, hidden_proj[_CANDIDATE], next_hidden)
        hidden = next_hidden


def _probabilities(
    network: Network,
    symbols: np.ndarray,
    activations: Iterable[Iterable[_StepActivations]],
) -> np.ndarray:
    logits = np.tile(network.bias, (len(symbols), 1, symbols.shape[1]))
    for w_output, order, steps in zip(network.outputs, _DIRECTIONS, activations):
        for step_logits, step in zip(logits[order], steps):
            step_logits += w_output @ step.after.T
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _backpropagate(
    network: Network,
    direction: int,
    symbols: np.ndarray,
    steps: list[_StepActivations],
    grad_logits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute one direction's gradients. Symbols, steps and logit gradients must be in its processing order."""
    w_input, w_recurrent, w_output = (weights[direction] for weights in network[:3])
    grad_w_input, grad_w_recurrent, grad_w_output = map(
        np.zeros_like, (w_input, w_recurrent, w_output)
    )
    grad_hidden = np.zeros_like(steps[0].after)
    grad_gates = np.empty((len(steps), *steps[0].gates.shape), w_input.dtype)
    for t in reversed(range(len(steps))):
        prev_hidden, (update, reset, candidate), hidden_proj, hidden = steps[t]
        grad_w_output += grad_logits[t] @ hidden
        grad_hidden += grad_logits[t].T @ w_output
        grad_gates_t = grad_gates[t]
        grad_gates_t[_CANDIDATE] = grad_hidden * update * (1 - candidate**2)
        grad_gates_t[_UPDATE] = (
            grad_hidden * (candidate - prev_hidden) * 2 * update * (1 - update)
        )
        grad_gates_t[_RESET] = (
            grad_gates_t[_CANDIDATE] * hidden_proj * 2 * reset * (1 - reset)
        )
        grad_hidden_proj = grad_gates_t.copy()
        grad_hidden_proj[_CANDIDATE] *= reset
        grad_w_recurrent += prev_hidden.T @ grad_hidden_proj
        grad_hidden = grad_hidden * (1 - update) + (
            grad_hidden_proj @ w_recurrent.transpose(0, 2, 1)
        ).sum(axis=0)
    for gate, unit in np.ndindex(3, w_input.shape[-1]):
        grad_w_input[gate, :, unit] = np.bincount(
            symbols.ravel(), grad_gates[:, gate, :, unit].ravel(), PAD + 1
        )
    return grad_w_input, grad_w_recurrent, grad_w_output
