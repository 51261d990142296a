"""Tests for SimHash fingerprints, pigeonring search and near-duplicate clustering."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.compare import assert_rows_equal_unordered, collect_rows
from tests.llm.samples import documents, generate_prose
from tests.support import create_df, collect_sorted_rows
from wellhouse.llm import simhash
from wellhouse.llm.pigeonring import Ring, link_fingerprints
from wellhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint_documents,
)


def find_component_representatives(rows):
    """Return two dicts mapping each text to its fingerprint and to its connected component's first row in corpus order."""
    ordered_rows = brute_force.distinct_in_corpus_order(rows)
    fingerprints = {text: brute_force.simhash(text) for _, text in ordered_rows}
    components = brute_force.hamming_components(fingerprints.values(), 3)
    representatives = {}
    return fingerprints, {
        text: representatives.setdefault(
            min(components[fingerprints[text]]), (doc_id, text)
        )
        for doc_id, text in ordered_rows
    }


def test_connected_components_match_brute_force(corpus):
    fingerprints, representatives = find_component_representatives(corpus.rows)
    expected = [
        (doc_id, fingerprints[text or ""], representatives[text or ""][0])
        for doc_id, text in corpus.rows
    ]
    assert_rows_equal_unordered(
        collect_rows(find_near_duplicates(corpus.docs)), expected
    )


def test_retains_one_complete_row_per_component(corpus, monkeypatch):
    # The sample corpus has more near-duplicates than this and the edge cases have fewer, so both join strategies run.
    monkeypatch.setattr(simhash, "MAX_BROADCAST_COPIES", 15)
    representatives = set(find_component_representatives(corpus.rows)[1].values())
    deduplicated_df = drop_near_duplicates(corpus.docs)
    assert deduplicated_df.dtypes == corpus.docs.dtypes
    assert_rows_equal_unordered(
        collect_rows(deduplicated_df),
        {
            row
            for row in collect_rows(corpus.docs)
            if (row[0], row[1] or "") in representatives
        },
    )


def test_shingle_length_is_configurable(spark):
    rows = [(i, generate_prose(i, i)) for i in range(9)]
    expected = [(doc_id, brute_force.simhash(text, 5)) for doc_id, text in rows]
    assert (
        collect_sorted_rows(
            fingerprint_documents(documents(spark, rows), shingle_words=5)
        )
        == expected
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_every_bit_difference_within_distance_has_matching_key_and_viable_chain(
    distance,
):
    ring = Ring(distance)
    lengths = range(1, ring.segments + 1)
    keys = [
        (mask, [(ring.chain(start, size), ring.budget(size)) for size in lengths])
        for start, mask in ring.keys()
    ]
    for bits in combinations(range(64), distance):
        diff_mask = sum(1 << bit for bit in bits)
        chains = (chain for mask, chain in keys if not diff_mask & mask)
        assert any(
            all((diff_mask & mask).bit_count() <= budget for mask, budget in chain)
            for chain in chains
        )


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(3, 1024), (3, 40), (1, 4), (5, 1024)]
)
def test_bucket_splitting_preserves_connectivity_of_chains_and_dense_clusters(
    spark, distance, max_bucket
):
    rng, fingerprints = random.Random(distance), set()
    for _walk in range(20):
        fingerprint = rng.getrandbits(64)
        for _step in range(15):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([distance, distance + 1]))
            )
            fingerprints.add(brute_force.to_signed_int64(fingerprint))
    cluster_centre = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 23)]
    bit_flips = (rng.sample(variable_bits, rng.randrange(7)) for _ in range(600))
    fingerprints |= {
        brute_force.to_signed_int64(cluster_centre ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }

    fingerprints_df = create_df(
        spark, "fingerprint long", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = collect_sorted_rows(
        link_fingerprints(fingerprints_df, distance, max_bucket)
    )
    assert brute_force.components(
        fingerprints, edges
    ) == brute_force.hamming_components(fingerprints, distance)


def test_rejects_distance_too_large_for_candidate_filtering():
    with pytest.raises(ValueError, match="distance"):
        Ring(16)
