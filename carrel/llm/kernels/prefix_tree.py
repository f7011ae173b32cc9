"""Similarity join of two bounded blocks of ordered sets: build a prefix tree from one and probe it with the other."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from carrel.llm.kernels.arrays import (
    mark_run_starts,
    distinct,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    segment_sums,
)

# The concatenated tokens of all sets, each set sorted in the global order, and the set offsets.
RaggedSets = tuple[np.ndarray, np.ndarray]


def find_similar_sets(
    build_sets: RaggedSets, probe_sets: RaggedSets | None, threshold: Fraction
) -> np.ndarray:
    """Return a (build index, probe index, overlap) row for each pair with Jaccard similarity of at least ``threshold``.

    If ``probe_sets`` is None, ``build_sets`` is self-joined and each pair appears once.
    """
    if probe_sets is None:
        sorted_tokens = np.sort(build_sets[0])
        shared_tokens = distinct(sorted_tokens[~mark_run_starts(sorted_tokens)])
    else:
        shared_tokens = np.intersect1d(
            distinct(build_sets[0]), distinct(probe_sets[0]), assume_unique=True
        )
    pair_batches = [np.empty((0, 3), np.int64)]
    if len(shared_tokens):
        paths = _TokenPaths(build_sets, shared_tokens)
        pair_batches += _traverse_prefix_tree(
            paths,
            paths if probe_sets is None else _TokenPaths(probe_sets, shared_tokens),
            threshold,
        )
    pairs = np.concatenate(pair_batches)
    return pairs[pairs[:, 0] < pairs[:, 1]] if probe_sets is None else pairs


def find_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list in ascending order, and the smallest node in each one's connected component."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[roots]


class _TokenPaths:
    """Sets filtered to the tokens that can contribute to an overlap, encoded as dense ids in the global order."""

    def __init__(self, sets: RaggedSets, shared_tokens: np.ndarray):
        tokens, offsets = sets
        token_ids = np.searchsorted(shared_tokens[:-1], tokens)
        is_shared = shared_tokens[token_ids] == tokens
        self.sizes = np.diff(offsets)
        self.lengths = segment_sums(is_shared, offsets, np.int64)
        self.tokens, self.offsets, self.alphabet = (
            token_ids[is_shared],
            lengths_to_offsets(self.lengths),
            len(shared_tokens),
        )

    def path(self, index: int) -> np.ndarray:
        return self.tokens[self.offsets[index] : self.offsets[index + 1]]


def _traverse_prefix_tree(
    build: _TokenPaths, probes: _TokenPaths, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Traverse the path-compressed prefix tree of the build-side sets with all probes in one batch.

    A node is a range of the sorted paths that share a prefix up to some depth. A probe's overlap with that
    prefix is counted once for the whole subtree. The probe is pruned as soon as the tokens remaining
    on either side are too few to reach the overlap required by the smallest set in the subtree.
    """
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator
    token_probe_ids = segment_ids(probes.offsets)
    probe_has_token = np.zeros((probes.alphabet, len(probes.sizes)), bool)
    probe_has_token[probes.tokens, token_probe_ids] = True
    probe_token_keys = token_probe_ids * probes.alphabet + probes.tokens

    sorted_indices = sorted(
        range(len(build.sizes)),
        key=lambda index: build.path(index).astype(">u4").tobytes(),
    )
    stack = [
        (
            np.array(sorted_indices),
            0,
            np.arange(len(probes.sizes)),
            np.zeros_like(probes.sizes),
            probes.lengths,
        )
    ]
    while stack:
        sets, depth, active, overlap, remaining = stack.pop()
        first = build.path(sets[0])[depth:]
        last = build.path(sets[-1])[depth:]
        is_equal = first[: len(last)] == last[: len(first)]
        edge = first[: len(is_equal) if is_equal.all() else is_equal.argmin()]
        if len(edge):
            depth += len(edge)
            overlap = overlap + probe_has_token[edge][:, active].sum(axis=0)
            next_positions = np.searchsorted(
                probe_token_keys, active * probes.alphabet + edge[-1], "right"
            )
            remaining = probes.offsets[active + 1] - next_positions

        lengths = build.lengths[sets]
        max_overlap = overlap + np.minimum(remaining, lengths.max() - depth)
        can_match = (
            max_overlap * denominator
            >= (probes.sizes[active] + build.sizes[sets].min()) * numerator
        )
        active, overlap, remaining = (
            active[can_match],
            overlap[can_match],
            remaining[can_match],
        )
        if not len(active):
            continue

        for terminal_set in sets[lengths == depth]:
            is_match = (
                overlap * denominator
                >= (probes.sizes[active] + build.sizes[terminal_set]) * numerator
            )
            yield np.column_stack(
                [
                    np.full(is_match.sum(), terminal_set),
                    active[is_match],
                    overlap[is_match],
                ]
            )
        longer_sets = sets[lengths > depth]
        if len(longer_sets):
            child_offsets = run_offsets(
                mark_run_starts(build.tokens[build.offsets[longer_sets] + depth])
            )
            stack += [
                (child, depth, active, overlap, remaining)
                for child in np.split(longer_sets, child_offsets[1:-1])
            ]
