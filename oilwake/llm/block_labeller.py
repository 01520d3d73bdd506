"""Bidirectional LSTM that classifies page blocks, based on Leonhardt, Anand and Khosla (2020).

Each block is represented by the sum of its tag path embeddings, the mean of its hashed word
embeddings, and a few layout features. Both directions propagate context across the whole page, so
the same paragraph can be classified as main text under a title or a comment under a reader's name.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from oilwake.llm.arrays import sizes_to_bounds, segment_ids, segment_positions
from oilwake.llm.html_blocks import Block
from oilwake.llm.learning import Weights, init_layer, sigmoid, embedding_gradient, train
from oilwake.llm.page_layouts import LabelledPage
from oilwake.llm.words import hash_words

_PATH_SIZE = 12
_WORD_BUCKETS = 4096
_WORD_SIZE = 4
# Layout features: length, link density, parent's share of the page text, whether the previous block
# has the same parent, and a bias term.
_SHAPE_SIZE = 5
_VECTOR_SIZE = _PATH_SIZE + _WORD_SIZE + _SHAPE_SIZE
_LSTM_STATE_SIZE = 16
_DIRECTIONS = ("forward", "backward")


class BlockFeatures(NamedTuple):
    """Block features for a batch of pages: path and word IDs, their counts, and layout features."""

    page_sizes: np.ndarray
    paths: np.ndarray
    path_sizes: np.ndarray
    words: np.ndarray
    word_sizes: np.ndarray
    shapes: np.ndarray


class BlockLabeller(NamedTuple):
    """A trained block classifier.

    ``names`` maps tags and CSS class tokens to vocabulary IDs. Unknown tokens are ignored.
    """

    names: dict[str, int]
    weights: Weights

    def label(self, pages: Sequence[list[Block]]) -> list[np.ndarray]:
        """Return a boolean mask of the main-text blocks for each page."""
        inputs = encode(pages, self.names)
        return np.split(logits(self.weights, inputs) > 0, np.cumsum(inputs.page_sizes))[
            :-1
        ]


def fit_block_labeller(
    pages: Sequence[LabelledPage], steps: int = 500, seed: int = 0
) -> BlockLabeller:
    """Train the classifier on pages whose blocks are labelled as main text or boilerplate."""
    doc_freq = Counter(
        token for blocks, _ in pages for token in set().union(*(b.path for b in blocks))
    )
    vocab = {
        token: i
        for i, token in enumerate(
            sorted(token for token in doc_freq if doc_freq[token] > 1)
        )
    }
    examples = [
        (encode([blocks], vocab), np.array(labels))
        for blocks, labels in pages
        if blocks
    ]
    if not examples:
        raise ValueError("There is no labelled block to train on")
    rng = np.random.default_rng(seed)
    weights = init_weights(len(vocab), rng)
    # Apply weight decay to the word embeddings so they do not overfit the training blocks.
    hyperparams = {
        "steps": steps,
        "batch_size": 24,
        "rate": 0.02,
        "decay": {"words": 3},
    }
    train(weights, gradients, examples, rng, **hyperparams)
    return BlockLabeller(vocab, weights)


def encode(pages: Sequence[list[Block]], vocab: dict[str, int]) -> BlockFeatures:
    paths, layout_features = [], []
    for blocks in pages:
        # On pages with a title, wrappers around every block (e.g. a page-wide form) add no signal.
        has_title = any("h1" in block.path for block in blocks)
        wrapper_tokens = (
            frozenset.intersection(*(b.path for b in blocks))
            if has_title
            else frozenset()
        )
        wrapper_tokens -= {"article", "main", "h1"}
        chars_by_parent = Counter()
        for block in blocks:
            chars_by_parent[block.parent] += len(block.text)
        total_chars = chars_by_parent.total()
        prev_parent = None
        for text, path, link_density, parent in blocks:
            paths.append(
                sorted(
                    vocab[token] for token in path - wrapper_tokens if token in vocab
                )
            )
            layout_features.append(
                (
                    len(text),
                    link_density,
                    chars_by_parent[parent] / total_chars,
                    parent == prev_parent,
                    1,
                )
            )
            prev_parent = parent
    words = hash_words(
        pa.array([block.text for blocks in pages for block in blocks], pa.string())
    )
    layout_features = np.array(layout_features, np.float32).reshape(-1, _SHAPE_SIZE)
    layout_features[:, 0] = np.log(layout_features[:, 0] / 50) / 2
    layout_features[:, 1:-1] = 4 * layout_features[:, 1:-1] - 2
    return BlockFeatures(
        np.array([len(blocks) for blocks in pages], np.int64),
        np.array([token_id for path in paths for token_id in path], np.int64),
        np.array([len(path) for path in paths], np.int64),
        (words.hashes % _WORD_BUCKETS).astype(np.int64),
        np.diff(words.bounds),
        layout_features,
    )


def init_weights(vocab_size: int, rng: np.random.Generator) -> Weights:
    weights = {
        "paths": np.zeros((vocab_size, _PATH_SIZE), np.float32),
        "words": np.zeros((_WORD_BUCKETS, _WORD_SIZE), np.float32),
    }
    for direction in _DIRECTIONS:
        weights |= {
            f"{direction}_in": init_layer(rng, _VECTOR_SIZE, 4 * _LSTM_STATE_SIZE),
            f"{direction}_loop": init_layer(
                rng, _LSTM_STATE_SIZE, 4 * _LSTM_STATE_SIZE
            ),
            f"{direction}_out": init_layer(rng, _LSTM_STATE_SIZE, 1)[:, 0],
        }
    return weights


def logits(weights: Weights, inputs: BlockFeatures) -> np.ndarray:
    """Return the log odds that each block is main text."""
    vectors = _vectors(weights, inputs)
    return sum(
        _LstmPass(weights, direction, vectors, inputs.page_sizes).logits
        for direction in _DIRECTIONS
    )


def gradients(
    weights: Weights, examples: Sequence[tuple[BlockFeatures, np.ndarray]]
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over all blocks."""
    pages, labels = zip(*examples)
    inputs = BlockFeatures(*map(np.concatenate, zip(*pages)))
    labels = np.concatenate(labels)
    vectors = _vectors(weights, inputs)
    passes = [
        _LstmPass(weights, direction, vectors, inputs.page_sizes)
        for direction in _DIRECTIONS
    ]
    d_logits = (sigmoid(sum(lstm_pass.logits for lstm_pass in passes)) - labels) / len(
        labels
    )
    grads: Weights = {}
    d_vectors = sum(lstm_pass.backpropagate(d_logits, grads) for lstm_pass in passes)
    d_paths, d_words, _ = np.split(
        d_vectors, [_PATH_SIZE, _PATH_SIZE + _WORD_SIZE], axis=1
    )
    d_words = d_words / inputs.word_sizes[:, None]
    return grads | {
        "paths": embedding_gradient(
            inputs.paths, d_paths.repeat(inputs.path_sizes, 0), weights["paths"]
        ),
        "words": embedding_gradient(
            inputs.words, d_words.repeat(inputs.word_sizes, 0), weights["words"]
        ),
    }


def _vectors(weights: Weights, inputs: BlockFeatures) -> np.ndarray:
    def sum_embeddings(
        table: np.ndarray, ids: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        totals = np.zeros((len(sizes), table.shape[1]), table.dtype)
        non_empty = sizes > 0
        totals[non_empty] = np.add.reduceat(
            table.take(ids, axis=0), sizes_to_bounds(sizes[non_empty])[:-1]
        )
        return totals

    path_embeddings = sum_embeddings(weights["paths"], inputs.paths, inputs.path_sizes)
    word_embeddings = sum_embeddings(weights["words"], inputs.words, inputs.word_sizes)
    word_embeddings /= inputs.word_sizes[:, None]
    return np.hstack([path_embeddings, word_embeddings, inputs.shapes])


class _LstmPass:
    """One LSTM direction over a batch of pages, using packed sequences instead of padding.

    Blocks are sorted by time step and then by page, longest page first. Each time step is therefore
    a contiguous slice, and its active pages are a prefix of those in the previous step.
    """

    def __init__(
        self,
        weights: Weights,
        direction: str,
        vectors: np.ndarray,
        page_sizes: np.ndarray,
    ):
        self._names = [f"{direction}_{layer}" for layer in ("in", "loop", "out")]
        self._into, self._loop, self._out = (weights[name] for name in self._names)
        offsets = sizes_to_bounds(page_sizes)
        seq_lengths = page_sizes[segment_ids(offsets)]
        step_ids = (
            segment_positions(offsets)
            if direction == "forward"
            else seq_lengths - 1 - segment_positions(offsets)
        )
        self._order = np.lexsort((-seq_lengths, step_ids))
        self._steps = [
            slice(*span)
            for span in pairwise(sizes_to_bounds(np.bincount(step_ids)).tolist())
        ]
        self._vectors = vectors[self._order]

        self._gates = self._vectors @ self._into
        self._states, self._squashed, self._old_states, self._old_cells = np.zeros(
            (4, len(step_ids), _LSTM_STATE_SIZE), vectors.dtype
        )
        hidden = cell = np.zeros((len(page_sizes), _LSTM_STATE_SIZE), vectors.dtype)
        for step in self._steps:
            hidden = hidden[: step.stop - step.start]
            cell = cell[: step.stop - step.start]
            self._old_states[step], self._old_cells[step] = hidden, cell
            self._gates[step] = sigmoid(self._gates[step] + hidden @ self._loop)
            input_gate, forget_gate, output_gate, candidate = self._split(
                self._gates[step]
            )
            cell = forget_gate * cell + input_gate * (2 * candidate - 1)
            self._squashed[step] = np.tanh(cell)
            self._states[step] = hidden = output_gate * self._squashed[step]
        self.logits = self._in_page_order(self._states @ self._out)

    def backpropagate(self, d_logits: np.ndarray, grads: Weights) -> np.ndarray:
        """Store this direction's weight gradients in ``grads`` and return the input gradients."""
        d_logits = d_logits[self._order]
        d_states = np.outer(d_logits, self._out)
        d_gates = self._gates * (1 - self._gates)
        d_hidden_next = d_cell_next = d_states[:0]
        for step in reversed(self._steps):
            input_gate, forget_gate, output_gate, candidate = self._split(
                self._gates[step]
            )
            d_hidden = d_states[step]
            tanh_cell = self._squashed[step]
            d_hidden[: len(d_hidden_next)] += d_hidden_next
            d_cell = d_hidden * output_gate * (1 - tanh_cell**2)
            d_cell[: len(d_cell_next)] += d_cell_next
            d_input_gate = d_cell * (2 * candidate - 1)
            d_forget_gate = d_cell * self._old_cells[step]
            d_output_gate = d_hidden * tanh_cell
            d_candidate = 2 * d_cell * input_gate
            d_gates[step] *= np.hstack(
                [d_input_gate, d_forget_gate, d_output_gate, d_candidate]
            )
            d_hidden_next = d_gates[step] @ self._loop.T
            d_cell_next = d_cell * forget_gate
        layer_grads = (
            self._vectors.T @ d_gates,
            self._old_states.T @ d_gates,
            self._states.T @ d_logits,
        )
        grads.update(zip(self._names, layer_grads))
        return self._in_page_order(d_gates @ self._into.T)

    def _in_page_order(self, values: np.ndarray) -> np.ndarray:
        restored = np.empty_like(values)
        restored[self._order] = values
        return restored

    @staticmethod
    def _split(gates: np.ndarray) -> np.ndarray:
        return gates.reshape(-1, 4, _LSTM_STATE_SIZE).transpose(1, 0, 2)
