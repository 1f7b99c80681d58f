"""Gated attention pooling for multiple instance learning (Ilse, Tomczak and Welling, 2018)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gazeloom.llm.words import counts_to_offsets, expand_run_lengths
from gazeloom.session import register_module_by_value

register_module_by_value(__name__)

_ENCODING_WIDTH = 24
_ATTENTION_WIDTH = 12
_BAGS_PER_STEP = 48
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4


class Weights(NamedTuple):
    """Parameters of the instance encoder, both gated attention branches and the bag classifier."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs: four per-instance arrays followed by two per-bag arrays."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights with small, normally distributed values."""
    enc_dim = _ENCODING_WIDTH
    attn_dim = _ATTENTION_WIDTH
    shapes = [
        (n_features, enc_dim),
        enc_dim,
        (enc_dim, attn_dim),
        (enc_dim, attn_dim),
        attn_dim,
        enc_dim,
        1,
    ]
    return Weights(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))


def forward(
    weights: Weights, features: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Score bags whose instances are consecutive rows of ``features``. Bags must be non-empty."""
    offsets = counts_to_offsets(bag_sizes)[:-1]
    encoded = np.tanh(features @ weights.encoder + weights.encoder_bias)
    content = np.tanh(encoded @ weights.content)
    gate = _sigmoid(encoded @ weights.gate)
    logits = (content * gate) @ weights.relevance
    exp_logits = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, offsets), bag_sizes)
    )
    attention = exp_logits / np.repeat(np.add.reduceat(exp_logits, offsets), bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
    scores = _sigmoid(pooled @ weights.classifier + weights.classifier_bias)
    return Activations(encoded, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: Weights, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean bag-level cross-entropy with respect to each weight."""
    encoded, content, gate, attention, pooled, scores = forward(
        weights, features, bag_sizes
    )
    error = (scores - labels) / len(labels)
    weighted_error = np.repeat(error, bag_sizes) * attention
    d_logits = weighted_error * (
        (encoded - np.repeat(pooled, bag_sizes, axis=0)) @ weights.classifier
    )
    d_product = np.outer(d_logits, weights.relevance)
    d_content = d_product * gate * (1 - content**2)
    d_gate = d_product * content * gate * (1 - gate)
    d_encoded_attn = d_content @ weights.content.T + d_gate @ weights.gate.T
    d_encoder = (np.outer(weighted_error, weights.classifier) + d_encoded_attn) * (
        1 - encoded**2
    )
    return Weights(
        encoder=features.T @ d_encoder,
        encoder_bias=d_encoder.sum(axis=0),
        content=encoded.T @ d_content,
        gate=encoded.T @ d_gate,
        relevance=d_logits @ (content * gate),
        classifier=error @ pooled,
        classifier_bias=error.sum(keepdims=True),
    )


def fit(
    features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, steps: int
) -> Weights:
    """Train the model on bag-level labels using Adam and a fixed seed."""
    rng = np.random.default_rng(0)
    offsets = counts_to_offsets(bag_sizes)
    weights = init_weights(features.shape[1], rng)
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, steps + 1):
        batch = rng.choice(
            len(bag_sizes), min(len(bag_sizes), _BAGS_PER_STEP), replace=False
        )
        bag_idx, instance_idx = expand_run_lengths(bag_sizes[batch])
        instances = features[offsets[batch][bag_idx] + instance_idx].astype(np.float32)
        grads = compute_gradients(
            weights, instances, bag_sizes[batch], labels[batch].astype(np.float32)
        )
        lr = _LEARNING_RATE * (1 - (step - 1) / steps)
        for weight, grad, (m, v) in zip(weights, grads, moments):
            grad += _WEIGHT_DECAY * weight
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weight -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return weights
