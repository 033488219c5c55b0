"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Each word's input is its word embedding concatenated with the sum of its character n-gram embeddings. One GRU
(Cho et al., 2014) processes a window forwards and another backwards. Attention pools their hidden states, and
a linear layer maps the weighted mean to a logit.

State arrays have the axes (step, direction, unit, window), so each time step is a few large vectorised operations.
"""

from typing import NamedTuple

import numpy as np

from ebbwatch.llm.lexicon import Inputs

Weights = dict[str, np.ndarray]

# Index used in a window matrix to pad the time steps after the end of a short text.
PADDING = -1


class ForwardCache(NamedTuple):
    """Outputs and intermediate activations of a forward pass. `gates` is populated only during training."""

    log_odds: np.ndarray
    pooled: np.ndarray
    attention: np.ndarray
    outputs: np.ndarray
    states: np.ndarray
    inputs: np.ndarray
    gates: list[tuple[np.ndarray, ...]]


def init_weights(
    feature_scores: dict[str, np.ndarray],
    embedding_dim: int,
    hidden_size: int,
    rng: np.random.Generator,
) -> Weights:
    """Initialise weights randomly, setting the first component of each embedding to its feature's score."""
    weights = {
        name: rng.normal(0, 0.01, (len(scores), embedding_dim))
        for name, scores in feature_scores.items()
    }
    for name, scores in feature_scores.items():
        weights[name][:, 0] = scores
    weights |= {
        "input": rng.normal(
            0, (2 * embedding_dim) ** -0.5, (2, 3 * hidden_size, 2 * embedding_dim)
        ),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def embed(weights: Weights, words: Inputs) -> np.ndarray:
    """Return one embedding per distinct word, followed by a zero vector for padding."""
    char_embeddings = _scatter_add_rows(
        weights["characters"], words.character_rows, words.owners, len(words.word_rows)
    )
    return np.pad(
        np.hstack([weights["words"][words.word_rows], char_embeddings]),
        ((0, 1), (0, 0)),
    )


def forward(
    weights: Weights,
    embeddings: np.ndarray,
    windows: np.ndarray,
    training: bool = False,
) -> ForwardCache:
    """Run the forward pass on a (step, window) matrix of row indices into `embeddings`."""
    (num_steps, batch_size), hidden_size = windows.shape, weights["recurrent"].shape[2]
    inputs = embeddings.take(np.stack([windows, windows[::-1]], 1), 0)
    states = np.zeros((num_steps + 1, 2, hidden_size, batch_size), embeddings.dtype)
    gates = []
    for step in range(num_steps):
        input_proj = weights["input"] @ inputs[step].mT
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gate_values = sigmoid(
            input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:]
        )
        update = gate_values[:, :hidden_size]
        reset = gate_values[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, :hidden_size] + reset * hidden_proj[:, :hidden_size]
        )
        np.add(states[step], update * (candidate - states[step]), out=states[step + 1])
        if training:
            gates.append((update, reset, candidate, hidden_proj[:, :hidden_size]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], 1)
    scores = np.where(windows == PADDING, -1e9, weights["attention"] @ outputs)
    attention = np.exp(scores - scores.max(0))
    attention /= attention.sum(0)
    pooled = np.einsum("suw,sw->uw", outputs, attention)
    return ForwardCache(
        weights["output"] @ pooled + weights["bias"],
        pooled,
        attention,
        outputs,
        states,
        inputs,
        gates,
    )


def compute_gradients(
    weights: Weights, words: Inputs, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean logistic loss over the windows by backpropagation through time."""
    embeddings = embed(weights, words)
    cache = forward(weights, embeddings, windows, training=True)
    d_log_odds = ((sigmoid(cache.log_odds) - labels) / len(labels)).astype(
        embeddings.dtype
    )
    d_attention = (weights["output"] @ cache.outputs) * d_log_odds
    d_scores = (
        cache.attention
        * (d_attention - (cache.attention * d_attention).sum(0))
        * (windows != PADDING)
    )
    d_outputs = weights["output"][:, None] * (cache.attention * d_log_odds)[:, None]
    d_outputs += weights["attention"][:, None] * d_scores[:, None]
    d_forward, d_backward = np.split(d_outputs, 2, 1)
    d_input_proj, d_hidden_proj = _backprop_through_time(
        weights, cache, np.stack([d_forward, d_backward[::-1]], 1)
    )

    d_inputs = d_input_proj.mT @ weights["input"]
    unpadded = np.flatnonzero(windows != PADDING)
    d_steps = (d_inputs[:, 0] + d_inputs[::-1, 1]).reshape(windows.size, -1)
    d_words, d_chars = np.hsplit(
        _scatter_add_rows(
            d_steps, unpadded, windows.ravel()[unpadded], len(words.word_rows)
        ),
        2,
    )
    return {
        "words": _scatter_add_rows(
            d_words, np.arange(len(d_words)), words.word_rows, len(weights["words"])
        ),
        "characters": _scatter_add_rows(
            d_chars, words.owners, words.character_rows, len(weights["characters"])
        ),
        "input": (d_input_proj @ cache.inputs).sum(0),
        "recurrent": (d_hidden_proj @ cache.states[:-1].mT).sum(0),
        "gate_bias": d_input_proj.sum(0).sum(2, keepdims=True),
        "attention": np.einsum("suw,sw->u", cache.outputs, d_scores),
        "output": cache.pooled @ d_log_odds,
        "bias": d_log_odds.sum(keepdims=True),
    }


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with a separate learning rate for each weight array."""

    def __init__(self, weights: Weights, learning_rates: dict[str, float]):
        self._weights = weights
        self._rates = learning_rates
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        """Update the weights in place."""
        self._steps += 1
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, grad in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            self._weights[name] -= (
                self._rates[name]
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )


def _backprop_through_time(
    weights: Weights, cache: ForwardCache, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients with respect to each time step's input projection and hidden-state projection."""
    d_input_proj = []
    d_hidden_proj = []
    d_prev_state = 0
    for step in reversed(range(len(cache.gates))):
        (update, reset, candidate, hidden_proj), d_state = (
            cache.gates[step],
            d_states[step] + d_prev_state,
        )
        d_gated_state = d_state * update
        d_candidate = d_gated_state * (1 - candidate**2)
        d_update = d_gated_state * (candidate - cache.states[step]) * (1 - update)
        d_candidate_hidden = d_candidate * reset
        d_reset = d_candidate_hidden * hidden_proj * (1 - reset)
        d_input_proj.append(np.concatenate([d_candidate, d_update, d_reset], 1))
        d_hidden_proj.append(np.concatenate([d_candidate_hidden, d_update, d_reset], 1))
        d_prev_state = (
            d_state - d_gated_state + weights["recurrent"].mT @ d_hidden_proj[-1]
        )
    return np.stack(d_input_proj[::-1]), np.stack(d_hidden_proj[::-1])


def _scatter_add_rows(
    values: np.ndarray, source_rows: np.ndarray, target_rows: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum `values[source_rows]` into the `target_rows` of a zero matrix with `num_rows` rows."""
    source_rows, target_rows = source_rows.astype(np.intp), target_rows.astype(np.intp)
    columns = [
        np.bincount(target_rows, column.take(source_rows), num_rows)
        for column in np.array(values.T, np.float64, order="C")
    ]
    return np.stack(columns, 1, dtype=values.dtype, casting="unsafe")
