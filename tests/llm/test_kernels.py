"""Tests that the vectorized kernels match naive loops and brute-force enumeration."""

import itertools
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carrel.llm.kernels.arrays import lengths_to_offsets
from carrel.llm.kernels.batches import iter_text_chunks, rebatch_by_key
from carrel.llm.kernels.chain_crf import fit_crf, forward_backward
from carrel.llm.kernels.hidden_markov import HiddenMarkov
from carrel.llm.kernels.kmeans_tree import fit_tree
from carrel.llm.kernels.prefix_tree import find_connected_components, find_similar_sets
from carrel.llm.kernels.words import split_words
from carrel.llm.kernels.wrappers import infer_wrapper, read_page

many_examples = settings(max_examples=150)
small_sets = st.lists(
    st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=12
)


@many_examples
@given(st.lists(st.text("ab\x00é \n\x0b\xa0", max_size=40), max_size=6))
def test_split_words_matches_builtin_split_without_hash_or_id_collisions(texts):
    encoded = [text.encode() for text in texts]
    actual = split_words(encoded)
    expected = [word for text in encoded for word in text.split()]
    assert [
        actual.data[start:end] for start, end in zip(actual.starts, actual.ends)
    ] == expected
    assert actual.counts.tolist() == [len(text.split()) for text in encoded]
    for word_keys in (actual.hashes(), actual.ids()):
        assert (
            len(set(zip(word_keys, expected)))
            == len(set(word_keys))
            == len(set(expected))
        )


def test_batching_does_not_split_texts_or_key_groups():
    texts = ["a" * 30, None, "b", "", "c" * 9, "d"]
    chunks = [chunk for _, chunk in iter_text_chunks(pa.array(texts), 8)]
    assert len(chunks) > 1 and sum(chunks, []) == [
        (text or "").encode() for text in texts
    ]
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3, 4])]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 2, 3],
        [4],
    ]


@many_examples
@given(
    small_sets,
    st.none() | small_sets,
    st.sampled_from([Fraction(1, 3), Fraction(17, 20), Fraction(1)]),
)
def test_prefix_tree_matches_brute_force_pairs(indexed_sets, probe_sets, threshold):
    def to_ragged_array(sets):
        return np.array(
            [token for token_set in sets for token in sorted(token_set)], np.uint64
        ), lengths_to_offsets(list(map(len, sets)))

    expected = [
        [left_id, right_id, len(left_set & right_set)]
        for left_id, left_set in enumerate(indexed_sets)
        for right_id, right_set in enumerate(probe_sets or indexed_sets)
        if (probe_sets or left_id < right_id)
        and len(left_set & right_set) >= threshold * len(left_set | right_set)
    ]
    assert (
        sorted(
            find_similar_sets(
                to_ragged_array(indexed_sets),
                probe_sets and to_ragged_array(probe_sets),
                threshold,
            ).tolist()
        )
        == expected
    )


def test_connected_components_use_minimum_node_as_root():
    nodes, roots = find_connected_components(
        np.array([9, 7, 8, 20, 3]), np.array([3, 8, 9, 30, 5])
    )
    assert dict(zip(nodes, roots)) == {3: 3, 5: 3, 7: 3, 8: 3, 9: 3, 20: 20, 30: 20}


def test_hmm_likelihoods_and_expected_counts_match_sum_over_all_paths():
    rng = np.random.default_rng(1)
    model = HiddenMarkov(
        rng.random(3), rng.random((3, 3)), rng.random((3, 4))
    ).normalized()
    sequences = [[0, 3], [2], [1, 1, 0, 2], [3, 0, 0]]
    likelihoods = []
    counts = HiddenMarkov(*map(np.zeros_like, model))
    for sequence in sequences:
        path_probs = {
            path: model.start[path[0]]
            * model.transition[path[:-1], path[1:]].prod()
            * model.emission[path, sequence].prod()
            for path in itertools.product(range(3), repeat=len(sequence))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            for count_array, indices in zip(
                counts, (path[0], (path[:-1], path[1:]), (path, sequence))
            ):
                np.add.at(count_array, indices, probability / likelihoods[-1])

    symbols = np.concatenate(sequences)
    offsets = lengths_to_offsets(list(map(len, sequences)))
    assert model.log10_likelihoods(symbols, offsets) == pytest.approx(
        np.log10(likelihoods)
    )
    for actual, expected in zip(
        model.expected_counts(symbols, offsets[:-1], np.diff(offsets)), counts
    ):
        assert actual == pytest.approx(expected, rel=1e-4)


def test_forward_backward_matches_sum_over_all_labellings():
    chains = [[0.3, -2.0], [], [1.0], [-0.5, 2.5, 0.1, -1.0]]
    coupling = 0.8
    marginals, agreements, log_partition = [], 0, 0
    for chain in filter(None, chains):
        labellings = np.array(list(itertools.product((0, 1), repeat=len(chain))))
        agreement_counts = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
        weights = np.exp(labellings @ chain + coupling * agreement_counts)
        marginals += list(weights @ labellings / weights.sum())
        agreements += weights @ agreement_counts / weights.sum()
        log_partition += math.log(weights.sum())
    actual = forward_backward(
        np.concatenate(chains), lengths_to_offsets(list(map(len, chains))), coupling
    )
    assert actual.marginals == pytest.approx(marginals)
    assert actual[1:] == pytest.approx((agreements, log_partition))


def test_crf_learns_positive_coupling_from_label_runs():
    labels = np.repeat(np.arange(60) % 2, 10)
    features = np.column_stack(
        [np.ones(600), labels + np.random.default_rng(0).normal(size=600)]
    )
    _, weight, coupling = fit_crf(
        features, labels, np.array([0, 300, 600]), np.zeros(3), 0.1
    )
    assert weight > 0.5 and coupling > 1.5


def test_best_bin_first_visits_all_leaves_and_nearest_leaf_early():
    vectors = np.repeat(np.eye(8), 40, axis=0) + np.random.default_rng(0).normal(
        0, 0.02, (320, 8)
    )
    tree = fit_tree(vectors, 20, 4)
    leaves = tree.leaves_of(vectors)
    visited = list(tree.best_bins_first(vectors[0]))
    assert (
        sorted(visited) == sorted(set(leaves)) and len(tree.centres) > len(visited) + 1
    )
    assert leaves[0] in visited[:5]


@pytest.mark.parametrize(
    ("pages", "wrapper"),
    [
        (["<h1>a</h1><p>b", "<h1>c</h1><p>d<p>e"], "<h1>#text</h1>(<p>#text</p>)+"),
        (["<div class=x>a</div><p>b", "<p>c"], "(<div x>#text</div>)?<p>#text</p>"),
        (
            ["<dl><dt>a<dd>b</dl>", "<dl><dt>a<dd>b<dt>c<dd>d<dd>e</dl>"],
            "<dl>(<dt>#text</dt>(<dd>#text</dd>)+)+</dl>",
        ),
        (["<ul></ul>", "<ul><li>a<li>b</ul>"], "<ul>(<li>#text</li>)*</ul>"),
    ],
)
def test_infer_wrapper_generalizes_mismatches_to_repeated_and_optional_elements(
    pages, wrapper
):
    assert str(infer_wrapper(list(map(read_page, pages)))) == f"<html>{wrapper}</html>"
