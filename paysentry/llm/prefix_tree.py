"""A trie of globally ordered, weighted sets for Jaccard similarity search."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

from paysentry.llm.batches import offsets_from_lengths, expand_run_lengths

_MEMBERSHIP_CELLS = 1 << 23


@dataclass
class _Node:
    """A trie node: its incoming edge's tokens, the sets that end at it, and its subtree's bounds."""

    label: np.ndarray
    ending: list[int]
    longest_rest: int
    smallest_size: int
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie (radix tree) of the sets whose indices are in `stored`.

    Args:
        sets: each set's tokens, as ascending ranks in the global order.
        sizes: each set's size, which may include elements that are unique to it and have no token.
        weights: the number of elements each token represents.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        sizes: np.ndarray,
        weights: np.ndarray,
        stored: np.ndarray,
    ):
        self._sets = sets
        self._sizes = sizes
        self._weights = weights
        self._top: list[_Node] = []
        set_weights = np.array([weights[tokens].sum() for tokens in sets])
        sorted_ids = sorted(stored.tolist(), key=lambda set_id: sets[set_id].tolist())
        stack = [(self._top, sorted_ids, 0, 0)] if sorted_ids else []
        while stack:
            siblings, subtree_ids, depth, prefix_weight = stack.pop()
            prefix_length = _common_prefix_length(
                sets[subtree_ids[0]], sets[subtree_ids[-1]]
            )
            label = sets[subtree_ids[0]][depth:prefix_length]
            prefix_weight += weights[label].sum()
            terminal_ids = [
                set_id for set_id in subtree_ids if len(sets[set_id]) == prefix_length
            ]
            node = _Node(
                label,
                terminal_ids,
                set_weights[subtree_ids].max() - prefix_weight,
                sizes[subtree_ids].min(),
            )
            siblings.append(node)
            for _, branch in groupby(
                subtree_ids[len(terminal_ids) :],
                lambda i, pos=prefix_length: sets[i][pos],
            ):
                stack.append(
                    (node.children, list(branch), prefix_length, prefix_weight)
                )

    def matches(
        self, probes: np.ndarray, threshold: Fraction, first_token_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield stored set indices, each with the indices in `probes` that meet the threshold.

        A pair is reported only if `first_token_mask` is true for its first common token, so trees
        with disjoint masks never report the same pair.
        """
        batch_size = max(1, _MEMBERSHIP_CELLS // len(self._weights))
        for start in range(0, len(probes), batch_size):
            yield from self._descend(
                probes[start : start + batch_size], threshold, first_token_mask
            )

    def _descend(
        self, probes: np.ndarray, threshold: Fraction, first_token_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the trie with a batch of probes, reusing each edge's overlap for its subtree."""
        weights, sizes = self._weights, self._sizes
        lengths = np.array([len(self._sets[set_id]) for set_id in probes])
        tokens = np.concatenate([self._sets[set_id] for set_id in probes])
        probe_index, _ = expand_run_lengths(lengths)
        membership = np.zeros((len(weights), len(probes)), bool)
        membership[tokens, probe_index] = True
        keys = probe_index * len(weights) + tokens
        weight_offsets = offsets_from_lengths(weights[tokens])
        end_offsets = weight_offsets[offsets_from_lengths(lengths)[1:]]

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        all_probes = np.arange(len(probes))
        stack = [(node, all_probes, np.zeros_like(all_probes)) for node in self._top]
        while stack:
            node, active, overlap = stack.pop()
            if len(node.label):
                has_token = membership[node.label].take(active, axis=1)
                edge_overlap = (
                    weights[node.label].astype(float) @ has_token.astype(float)
                ).astype(np.int64)
                newly_matched = np.flatnonzero((overlap == 0) & (edge_overlap > 0))
                overlap = overlap + edge_overlap
                suffix_start = np.searchsorted(
                    keys, active * len(weights) + node.label[-1], "right"
                )
                max_remaining = np.minimum(
                    end_offsets[active] - weight_offsets[suffix_start],
                    node.longest_rest,
                )
                is_candidate = meets_threshold(
                    overlap + max_remaining, sizes[probes[active]] + node.smallest_size
                )
                is_candidate[newly_matched] &= first_token_mask[
                    node.label[has_token[:, newly_matched].argmax(axis=0)]
                ]
                active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active):
                for set_id in node.ending:
                    is_match = meets_threshold(
                        overlap, sizes[probes[active]] + sizes[set_id]
                    )
                    yield set_id, probes[active[is_match]]
                stack.extend((child, active, overlap) for child in node.children)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length
