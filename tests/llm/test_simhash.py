"""Tests for SimHash fingerprints, covering masks and connected components against brute-force references."""

import random
from itertools import combinations

import pytest
import xxhash

from quayside.llm.components import find_component_roots
from quayside.llm.simhash import SimHash, covering_masks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs,
    collect_by_doc_id,
    random_text,
    make_docs_from_rows,
)
from tests.support.builders import make_df, collect_sorted_rows

ALL_BITS = 2**64 - 1


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def fingerprint(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius_at_every_depth(radius):
    matched_bits = 0
    for _ in range(3):
        masks = covering_masks(radius, matched_bits)
        free_bits = [1 << bit for bit in range(64) if not matched_bits >> bit & 1]
        assert all(mask & matched_bits == matched_bits for mask in masks)
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )
        matched_bits = masks[-1]


@pytest.mark.parametrize(
    ("session", "operator"), [("spark", SimHash()), ("strained_spark", SimHash(2, 3))]
)
def test_fingerprints_and_components_match_brute_force(request, session, operator):
    words = random_text(0, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE two",
        "a b c a b c a b c",
        random_text(1, 50),
        random_text(1, 50),
    ]
    for revision in range(60):
        words[revision * 5] = "changed"
        texts.append(" ".join(words))
    fingerprints = {
        n: to_signed_int64(fingerprint(text, operator.shingle_words))
        for n, text in enumerate(texts)
    }
    component_ids = list(
        groups(
            fingerprints, find_pairs_within_radius(fingerprints, operator.radius)
        ).values()
    )
    assert len(set(component_ids)) < len(set(fingerprints.values()))

    result_df = operator.components(make_docs(request.getfixturevalue(session), texts))
    expected = [
        (fingerprints[n], component_id, component_ids.count(component_id))
        for n, component_id in enumerate(component_ids)
    ]
    assert (
        collect_by_doc_id(result_df, "fingerprint", "component_id", "component_size")
        == expected
    )


def test_splitting_oversized_buckets_preserves_components_without_emitting_all_pairs(
    spark,
):
    rng = random.Random(3)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 19)]
    fingerprints = {
        to_signed_int64(
            base_fingerprint ^ sum(1 << bit for bit in rng.sample(variable_bits, n % 7))
        )
        for n in range(900)
    }
    pairs = find_pairs_within_radius(dict(zip(fingerprints, fingerprints)), 2)
    edges = (
        SimHash(bucket_limit=16)
        .links(
            make_df(spark, [(value,) for value in fingerprints], "fingerprint BIGINT")
        )
        .collect()
    )
    assert groups(fingerprints, edges) == groups(fingerprints, pairs)
    assert len(edges) < len(pairs) / 2


def test_finds_components_larger_than_task_limit_in_multiple_passes(spark):
    chain = random.Random(1).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(501, 700)),
        (-1, 2**63 - 1),
    ]
    roots = find_component_roots(
        make_df(spark, edges, "a BIGINT, b BIGINT"), links_per_task=100
    ).rows.collect()
    nodes = {node for edge in edges for node in edge}
    assert len(roots) == len(nodes)
    assert len({row.root for row in roots}) == 3
    assert groups(nodes, roots) == groups(nodes, edges)


def test_drop_duplicates_keeps_one_row_per_component(spark):
    first_text = random_text(1, 3000)
    second_text = random_text(2, 30)
    third_text = random_text(3, 30)
    rows = [
        (5, first_text),
        (2, first_text + " more"),
        (None, first_text),
        (9, second_text),
        (9, second_text),
        (9, third_text),
        (None, "alone"),
    ]
    deduplicated_df = SimHash().drop_duplicates(
        make_docs_from_rows(spark, [*rows, (3, None), (4, " ")])
    )
    expected = [
        (2, first_text + " more"),
        (9, second_text),
        (9, third_text),
        (None, "alone"),
        (3, None),
    ]
    assert collect_sorted_rows(deduplicated_df) == sorted(expected, key=repr)
