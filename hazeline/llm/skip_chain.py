"""A vectorised skip-chain conditional random field (Sutton and McCallum, 2004).

Chain edges connect adjacent tokens, and skip edges connect distant mentions of the same word. The
resulting graph has cycles, so training and inference use loopy belief propagation for marginals.

Evidence decays along a chain of skip edges. Decoding therefore also treats each such chain as a hub
and propagates its highest-confidence label to all untagged mentions, regardless of chain length.
"""

from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np

# A message has converged once none of its log values changes by more than this.
_TOLERANCE = 1e-2
# Messages can oscillate indefinitely around a cycle, so damp updates after this many sweeps.
_UNDAMPED_SWEEPS = 16

# Prior log odds of label 0 against each other label, so unseen features default to label 0.
_PRIOR = 5.0


@dataclass(frozen=True)
class TokenGraph:
    """A graph of tokens, with one row of feature indices per token plus chain and skip edges.

    Each edge array holds token indices in shape `(2, num_edges)`. Indices are unique within a row.
    """

    features: np.ndarray
    edges: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SkipChainCrf:
    """A CRF with log potentials `unary[feature, label]` and `pairwise[edge_type, label, label]`."""

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: TokenGraph,
        labels: np.ndarray,
        shape: tuple[int, int],
        steps: int = 120,
        learning_rate: float = 0.5,
        l2: float = 0.05,
    ) -> Self:
        """Maximise label likelihood with AdaGrad. `shape` is `(num_features, num_labels)`."""
        model = cls(np.zeros(shape), np.zeros((len(graph.edges), shape[1], shape[1])))
        one_hot = np.eye(shape[1])[labels]
        observed_pairs = np.array(
            [one_hot[left].T @ one_hot[right] for left, right in graph.edges]
        )
        grad_sq_sums = [np.ones_like(model.unary), np.ones_like(model.pairwise)]
        for _ in range(steps):
            beliefs, messages = model._propagate(graph)
            errors = np.repeat(one_hot - beliefs, graph.features.shape[1], axis=0)
            unary_grad = [
                np.bincount(graph.features.ravel(), e, shape[0]) for e in errors.T
            ]
            pair_grad = observed_pairs - model._expected_pairs(graph, beliefs, messages)
            grads = (
                np.transpose(unary_grad) - l2 * model.unary,
                pair_grad - l2 * model.pairwise,
            )
            for weights, grad, grad_sq_sum in zip(
                (model.unary, model.pairwise), grads, grad_sq_sums, strict=True
            ):
                grad_sq_sum += grad**2
                weights += learning_rate * grad / np.sqrt(grad_sq_sum)
        return model

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal label probabilities for each token."""
        return self._propagate(graph)[0]

    def decode(self, graph: TokenGraph) -> np.ndarray:
        """Predict token labels, propagating those favoured by skip edges across entire chains.

        The first pass omits skip edges so that mentions without a cue cannot outweigh one with a
        cue. Propagated labels are evidence for neighbours in later passes, until none are added.
        """
        (chain_edges, skip_edges), weights = graph.edges, self.pairwise[1]
        hubs = _find_chain_starts(skip_edges, len(graph.features))
        can_propagate = weights.diagonal() + weights[0, 0] > weights[0] + weights[:, 0]
        local_beliefs = self.marginals(
            TokenGraph(graph.features, (chain_edges, skip_edges[:, :0]))
        )
        labels = _propagate_hub_labels(local_beliefs, hubs, can_propagate)
        while True:
            updated = _propagate_hub_labels(
                self._propagate(graph, labels)[0], hubs, can_propagate
            )
            if np.array_equal(updated, labels):
                return labels
            labels = updated

    def _propagate(
        self, graph: TokenGraph, evidence: np.ndarray | None = None
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return beliefs and, per edge type, the converged messages to left and right endpoints.

        Tokens with a non-zero `evidence` label are clamped to it. Each sweep updates only the edges
        of tokens whose messages changed, so disconnected components converge independently.
        """
        scores = sum(self.unary[column] for column in graph.features.T)
        scores[:, 0] += _PRIOR
        beliefs = np.exp(scores - scores[:, :1])
        if evidence is not None:
            beliefs[evidence > 0] = np.eye(beliefs.shape[1])[evidence[evidence > 0]]
        messages = [np.ones((*edges.shape, beliefs.shape[1])) for edges in graph.edges]
        potentials = np.exp(self.pairwise)
        changed = np.ones(len(beliefs), bool)
        for sweep in count(1):
            if not changed.any():
                return _normalise_rows(beliefs), messages
            active, changed = changed, np.zeros_like(changed)
            for potential, edges, incoming in zip(
                potentials, graph.edges, messages, strict=True
            ):
                edge_ids = np.flatnonzero(active[edges[0]] | active[edges[1]])
                endpoints = edges.take(edge_ids, axis=1)
                previous = incoming.take(edge_ids, axis=1)
                from_left, from_right = beliefs.take(endpoints, axis=0) / previous
                update = _normalise_rows(
                    np.array([from_right @ potential.T, from_left @ potential])
                )
                update /= previous
                if sweep > _UNDAMPED_SWEEPS:
                    update **= _UNDAMPED_SWEEPS / sweep
                incoming[:, edge_ids] = previous * update
                for tokens, factors in zip(endpoints, update, strict=True):
                    beliefs[tokens] = beliefs.take(tokens, axis=0) * factors
                changed[
                    endpoints[(np.abs(np.log(update)) > _TOLERANCE).any(axis=2)]
                ] = True

    def _expected_pairs(
        self, graph: TokenGraph, beliefs: np.ndarray, messages: list[np.ndarray]
    ) -> np.ndarray:
        expected = np.exp(self.pairwise)
        for potential, edges, incoming in zip(
            expected, graph.edges, messages, strict=True
        ):
            left, right = beliefs[edges] / incoming
            totals = ((left @ potential) * right).sum(axis=1, keepdims=True)
            potential *= (left / totals).T @ right
        return expected


def _find_chain_starts(edges: np.ndarray, num_tokens: int) -> np.ndarray:
    """Find the first token in each token's chain using pointer jumping."""
    parents = np.arange(num_tokens)
    parents[edges[1]] = edges[0]
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def _propagate_hub_labels(
    beliefs: np.ndarray, hubs: np.ndarray, can_propagate: np.ndarray
) -> np.ndarray:
    """Return argmax labels, replacing 0 with the hub's most confident label that can propagate."""
    labels = beliefs.argmax(axis=1)
    tagged = np.flatnonzero(can_propagate[labels])
    tagged = tagged[np.argsort(-beliefs[tagged, labels[tagged]], kind="stable")]
    tagged_hubs, best_indices = np.unique(hubs[tagged], return_index=True)
    hub_labels = np.zeros_like(labels)
    hub_labels[tagged_hubs] = labels[tagged[best_indices]]
    return np.where(labels > 0, labels, hub_labels[hubs])


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[-1], 1)))
