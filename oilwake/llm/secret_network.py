"""A character-level convolutional network that distinguishes secrets from false positives."""

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from oilwake.llm.arrays import sizes_to_bounds, segment_ids
from oilwake.llm.learning import Weights, init_layer, sigmoid, embedding_gradient, train
from oilwake.llm.secret_rules import Candidate

Finding = tuple[Candidate, bool]

_KERNEL_WIDTH = 6
_EMBEDDING_SIZE = 12
_NUM_FILTERS = 32
_HIDDEN_SIZE = 32
# Each ASCII code has separate symbols before, inside and after the value. Non-ASCII maps to 127.
_NUM_CHAR_CODES = 128
_SYMBOLS_PER_PASS = 1 << 16


@dataclass(frozen=True)
class SecretModel:
    """Network weights, Platt scaling parameters and the probability threshold for a secret."""

    weights: Weights
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, candidates: Sequence[Candidate]) -> np.ndarray:
        return sigmoid(self.slope * logits(self.weights, candidates) + self.intercept)


def fit_secret_model(
    findings: Sequence[Finding],
    min_recall: float = 0.98,
    steps: int = 500,
    seed: int = 0,
) -> SecretModel:
    """Train the classifier on candidates labelled as secret or non-secret.

    A quarter of the values is held out to calibrate the output (Platt, 1999) and tune the
    threshold, which is lowered from 0.5 until the expected recall on new secrets of the same kinds
    reaches ``min_recall``. Both splits must contain both classes.
    """
    train_set, holdout_set = [], []
    for finding in findings:
        (
            train_set if zlib.crc32(finding[0].value.encode()) % 4 else holdout_set
        ).append(finding)
    if any(
        len({label for _, label in split}) < 2 for split in (train_set, holdout_set)
    ):
        raise ValueError("Too few secrets or non-secrets to train and calibrate on")
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    train(weights, gradients, train_set, rng, steps=steps, batch_size=48)

    candidates, labels = zip(*holdout_set)
    scores = logits(weights, candidates)
    labels = np.array(labels)
    slope, intercept = _fit_platt_scaling(scores, labels)
    positive_probs = np.sort(sigmoid(slope * scores[labels] + intercept))
    # A new secret scores below the k-th lowest of n held-out secrets with probability k / (n + 1).
    cutoff_rank = math.floor((1 - min_recall) * (len(positive_probs) + 1))
    threshold = min(float(positive_probs[cutoff_rank - 1]), 0.5) if cutoff_rank else 0.0
    return SecretModel(weights, slope, intercept, threshold)


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialise the weights, with similar embeddings for characters of the same class.

    Grouping digits, uppercase and lowercase letters lets the model learn token formats first.
    """
    char_classes = [
        c.isdigit() + 2 * c.isupper() + 3 * c.islower()
        for c in map(chr, range(_NUM_CHAR_CODES))
    ]
    class_embeddings = rng.normal(0, 0.6, (3, 4, _EMBEDDING_SIZE))[
        :, char_classes
    ].reshape(-1, _EMBEDDING_SIZE)
    return {
        "symbols": (
            class_embeddings + rng.normal(0, 0.4, class_embeddings.shape)
        ).astype(np.float32),
        "filters": init_layer(rng, _KERNEL_WIDTH * _EMBEDDING_SIZE, _NUM_FILTERS),
        "filter_bias": np.zeros(_NUM_FILTERS, np.float32),
        "hidden": init_layer(rng, _NUM_FILTERS, _HIDDEN_SIZE),
        "hidden_bias": np.zeros(_HIDDEN_SIZE, np.float32),
        "output": init_layer(rng, _HIDDEN_SIZE, 1)[:, 0],
    }


def logits(weights: Weights, candidates: Sequence[Candidate]) -> np.ndarray:
    """Compute the uncalibrated score of each full candidate, convolving in bounded-size chunks."""
    windows, bounds = _build_conv_windows(candidates)
    pooled = np.full((len(candidates), _NUM_FILTERS), -np.inf)
    for start in range(0, len(windows), _SYMBOLS_PER_PASS):
        conv_out = _convolve(weights, windows[start : start + _SYMBOLS_PER_PASS])[1]
        in_chunk = (bounds[1:] > start) & (bounds[:-1] < start + len(conv_out))
        chunk_max = np.maximum.reduceat(
            conv_out, np.maximum(bounds[:-1][in_chunk] - start, 0)
        )
        pooled[in_chunk] = np.maximum(pooled[in_chunk], chunk_max)
    return _hidden_layer(weights, pooled) @ weights["output"]


def gradients(weights: Weights, findings: Sequence[Finding]) -> Weights:
    """Compute the gradients of the mean cross-entropy loss."""
    candidates, labels = zip(*findings)
    windows, bounds = _build_conv_windows(candidates)
    inputs, conv_out = _convolve(weights, windows)
    max_idx = np.array(
        [
            conv_out[start:end].argmax(axis=0) + start
            for start, end in zip(bounds, bounds[1:])
        ]
    )
    pooled = np.take_along_axis(conv_out, max_idx, axis=0)
    hidden = _hidden_layer(weights, pooled)

    grad_logits = (sigmoid(hidden @ weights["output"]) - np.array(labels)) / len(labels)
    grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
    grad_conv = np.zeros_like(conv_out)
    np.put_along_axis(grad_conv, max_idx, grad_hidden @ weights["hidden"].T, axis=0)
    active_idx = np.unique(max_idx)
    grad_conv = grad_conv[active_idx]
    grad_embeddings = (grad_conv @ weights["filters"].T).reshape(-1, _EMBEDDING_SIZE)
    return {
        "symbols": embedding_gradient(
            windows[active_idx].ravel(), grad_embeddings, weights["symbols"]
        ),
        "filters": inputs[active_idx].T @ grad_conv,
        "filter_bias": grad_conv.sum(axis=0),
        "hidden": pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": hidden.T @ grad_logits,
    }


def _build_conv_windows(
    candidates: Sequence[Candidate],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sliding windows of symbol ids and the boundary offsets between candidates.

    Padding prevents a window from spanning two candidates.
    """
    padding = "\0" * (_KERNEL_WIDTH - 1)
    parts = [
        part for c in candidates for part in (padding + c.before, c.value, c.after)
    ]
    code_points = np.frombuffer(
        "".join([*parts, padding, "\0"]).encode("utf-32-le"), np.uint32
    )
    bounds = sizes_to_bounds([len(part) for part in parts])
    symbols = np.minimum(code_points, _NUM_CHAR_CODES - 1).astype(np.int16)
    symbols[: bounds[-1]] += segment_ids(bounds) % 3 * _NUM_CHAR_CODES
    return (
        np.lib.stride_tricks.sliding_window_view(symbols, _KERNEL_WIDTH)[:-1],
        bounds[::3],
    )


def _convolve(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inputs = weights["symbols"].take(windows, axis=0).reshape(len(windows), -1)
    return inputs, inputs @ weights["filters"] + weights["filter_bias"]


def _hidden_layer(weights: Weights, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)


def _fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression with Newton's method and return its slope and intercept.

    Targets are smoothed away from 0 and 1, so the fit stays finite even under perfect separation.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design = np.stack([scores, np.ones_like(scores)], axis=1)
    coefs = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probs - targets))
        coefs -= step
        if np.abs(step).max() < 1e-8:
            return float(coefs[0]), float(coefs[1])
    raise ArithmeticError("The calibration did not converge")
