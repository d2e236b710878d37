"""A character-level bidirectional LSTM with CRF transitions (after Lample et al., 2016), in numpy.

Piecewise linear gates and a clipped cell state make the network cheap enough to run on every
character of a corpus. Arrays are time-major, with the window (batch) axis last, so each step works
on contiguous memory.

Tags use the BIO scheme: 0 is outside, 2k + 1 begins a span of kind k and 2k + 2 continues it.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from townmark.llm.optimizer import Adam

# ASCII characters map to their code points. All others map to NON_ASCII, and PADDING pads windows.
NON_ASCII, PADDING = 128, 129

_FORBIDDEN_SCORE = -50.0


class Network(NamedTuple):
    """Model parameters. ``gates`` maps (embedding, hidden state, 1) to four gates per direction."""

    embeddings: np.ndarray
    gates: np.ndarray
    outputs: np.ndarray
    transitions: np.ndarray


class _ForwardCache(NamedTuple):
    """Per-step activations from the forward pass, cached for backpropagation."""

    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray


def encode_symbols(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.minimum(code_points, NON_ASCII).astype(np.uint8)


def _allowed_transitions(n_tags: int) -> np.ndarray:
    """Return a mask of valid BIO transitions. An inside tag must follow a tag of the same kind."""
    from_tag, to_tag = np.indices((n_tags, n_tags))
    return (
        (to_tag == 0)
        | (to_tag % 2 == 1)
        | (from_tag == to_tag)
        | (from_tag == to_tag - 1)
    )


def init_network(
    n_kinds: int, embed_dim: int, hidden_dim: int, rng: np.random.Generator
) -> Network:
    """Initialize random parameters, with one initial embedding for letters and one for digits."""
    embeddings = rng.normal(0, 0.7, (embed_dim, PADDING + 1))
    for char_class in (
        [*string.ascii_letters.encode(), NON_ASCII],
        list(string.digits.encode()),
    ):
        embeddings[:, char_class] = embeddings[:, char_class[:1]]
    gates = rng.normal(0, 0.08, (2, 4 * hidden_dim, embed_dim + hidden_dim + 1))
    gates[:, :, -1] = np.repeat([0.4, 0.7, 0.6, 0.0], hidden_dim)
    n_tags = 2 * n_kinds + 1
    outputs = rng.normal(0, 0.5, (2, n_tags, hidden_dim + 1))
    transitions = np.where(_allowed_transitions(n_tags), 0.0, _FORBIDDEN_SCORE)
    return Network(
        *(
            param.astype(np.float32)
            for param in (embeddings, gates, outputs, transitions)
        )
    )


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    """Split into the input, forget and output gates and the candidate values."""
    hidden_dim = gates.shape[-2] // 4
    return [
        gates[..., start : start + hidden_dim, :]
        for start in range(0, 4 * hidden_dim, hidden_dim)
    ]


def _forward(
    network: Network, symbols: np.ndarray, remember: bool
) -> tuple[np.ndarray, _ForwardCache]:
    """Compute emission scores. Per-step gates and cell states are cached only if ``remember``."""
    (n_steps, n_windows), dtype = symbols.shape, network.gates.dtype
    embed_dim = len(network.embeddings)
    hidden_dim = network.gates.shape[1] // 4
    embedded = network.embeddings.take(symbols, axis=1).swapaxes(0, 1)
    inputs = np.empty((n_steps + 1, 2, embed_dim + hidden_dim + 1, n_windows), dtype)
    inputs[:-1, 0, :embed_dim], inputs[:-1, 1, :embed_dim] = embedded, embedded[::-1]
    inputs[0, :, embed_dim:], inputs[:, :, -1] = 0, 1
    n_slots = n_steps + 1 if remember else 1
    gates = np.empty((n_slots, 2, 4 * hidden_dim, n_windows), dtype)
    cells = np.zeros((n_slots, 2, hidden_dim, n_windows), dtype)
    for step in range(n_steps):
        step_gates = gates[step % n_slots]
        cell = cells[(step + 1) % n_slots]
        np.matmul(network.gates, inputs[step], out=step_gates)
        input_gate, forget_gate, output_gate, candidate = _split_gates(step_gates)
        step_gates[:, : 3 * hidden_dim].clip(0, 1, out=step_gates[:, : 3 * hidden_dim])
        candidate.clip(-1, 1, out=candidate)
        np.multiply(forget_gate, cells[step % n_slots], out=cell)
        cell += input_gate * candidate
        np.multiply(
            output_gate,
            cell.clip(-1, 1, out=cell),
            out=inputs[step + 1, :, embed_dim:-1],
        )
    scores = network.outputs[0] @ inputs[1:, 0, embed_dim:]
    scores += network.outputs[1] @ inputs[:0:-1, 1, embed_dim:]
    return scores, _ForwardCache(inputs, gates[:n_steps], cells)


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple:
    """Return the negative log-likelihood and its gradients w.r.t. scores and transitions."""
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores - max_scores, dtype=np.float64)
    exp_trans = np.exp(transitions, dtype=np.float64)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty(max_scores.shape)
    for step in range(len(scores)):
        if step:
            forward[step] *= exp_trans.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    exp_scores /= scales
    for step in range(len(scores) - 1, 0, -1):
        backward[step - 1] = exp_trans @ (exp_scores[step] * backward[step])
    one_hot = tags[:, None] == np.arange(len(transitions))[:, None]
    observed = np.bincount(
        (tags[:-1] * len(exp_trans) + tags[1:]).ravel(), minlength=exp_trans.size
    )
    observed = observed.reshape(exp_trans.shape)
    expected = exp_trans * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        + max_scores.sum()
        - scores[one_hot].sum()
        - (observed * transitions).sum()
    )
    return (
        loss,
        (forward * backward - one_hot).astype(scores.dtype),
        expected - observed,
    )


def loss_and_gradients(
    network: Network, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Network]:
    """Compute the CRF loss of tagged windows and its gradients by backpropagation through time."""
    scores, cache = _forward(network, symbols, remember=True)
    loss, d_scores, d_transitions = _crf_gradients(scores, network.transitions, tags)
    embed_dim = len(network.embeddings)
    d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_states = network.outputs[:, :, :-1].swapaxes(1, 2) @ d_scores

    input_gate, forget_gate, output_gate, candidate = _split_gates(cache.gates)
    lower_bounds = np.repeat([0, 0, 0, -1], input_gate.shape[2])[:, None]
    # Local gradient of each gate: its activation derivative times the value it multiplies.
    d_gates = np.concatenate(
        [candidate, cache.cells[:-1], cache.cells[1:], input_gate], axis=2
    )
    d_gates *= (cache.gates > lower_bounds) & (cache.gates < 1)
    unclipped = abs(cache.cells[1:]) < 1
    d_inputs, d_cell = np.zeros_like(cache.inputs), 0
    for step in reversed(range(len(symbols))):
        d_state = d_states[step] + d_inputs[step + 1, :, embed_dim:-1]
        d_cell = (d_cell + d_state * output_gate[step]) * unclipped[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
        np.matmul(network.gates.swapaxes(1, 2), d_gates[step], out=d_inputs[step])
        d_cell = d_cell * forget_gate[step]

    d_embedded = d_inputs[:-1, 0, :embed_dim] + d_inputs[-2::-1, 1, :embed_dim]
    d_embedded_by_dim = d_embedded.swapaxes(0, 1)
    return loss, Network(
        embeddings=np.stack(
            [
                np.bincount(symbols.ravel(), row.ravel(), PADDING + 1)
                for row in d_embedded_by_dim
            ]
        ),
        gates=(d_gates @ cache.inputs[:-1].swapaxes(2, 3)).sum(axis=0),
        outputs=(d_scores @ cache.inputs[1:, :, embed_dim:].swapaxes(2, 3)).sum(axis=0),
        transitions=d_transitions * _allowed_transitions(len(d_transitions)),
    )


def fit(
    network: Network, batches: Iterable[tuple], n_steps: int, learning_rate: float
) -> None:
    """Train in place on ``n_steps`` (symbols, tags) batches, decaying the learning rate to zero."""
    recurrent_optimizer = Adam(network[:2])
    readout_optimizer = Adam(network[2:])
    for step, (symbols, tags) in zip(range(n_steps), batches, strict=False):
        _, gradients = loss_and_gradients(network, symbols, tags)
        norm = sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5
        gradients = [gradient / max(norm, 1.0) for gradient in gradients]
        current_lr = learning_rate * min(1.0, 2 * (1 - step / n_steps))
        recurrent_optimizer.step(gradients[:2], current_lr)
        # Hidden states are in [-1, 1], so confident scores need much larger weights than gates do.
        readout_optimizer.step(gradients[2:], 5 * current_lr)


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for each window."""
    trellis = scores.copy()
    for step in range(1, len(trellis)):
        trellis[step] += (trellis[step - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.zeros((len(trellis), trellis.shape[2]), np.int64)
    # Skip backtracking if the path ends on tag 0 and tag 0 is always its own best predecessor.
    may_have_span = (
        trellis[:, 1:] + transitions[1:, :1] > trellis[:, :1] + transitions[0, 0]
    ).any(axis=(0, 1))
    active_windows = np.flatnonzero(may_have_span | (trellis[-1].argmax(axis=0) > 0))
    trellis = trellis[:, :, active_windows]
    tags[-1, active_windows] = current = trellis[-1].argmax(axis=0)
    for step in range(len(trellis) - 2, -1, -1):
        tags[step, active_windows] = current = (
            trellis[step] + transitions[:, current]
        ).argmax(axis=0)
    return tags


def decode(network: Network, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the best tag sequence for each window and the emission scores of all tags."""
    scores, _ = _forward(network, symbols, remember=False)
    return viterbi(scores, network.transitions), scores
