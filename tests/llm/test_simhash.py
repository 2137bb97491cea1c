"""Tests for SimHash fingerprints, the Gray-order index and near-duplicate groups, checked against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from creditloom.llm.gray_index import cluster_codes, spanning_edges
from creditloom.llm.jobs import near_duplicate_report
from creditloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.building import create_df, read_source_records
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in shingle_starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                components[src] | components[dst], components[src] | components[dst]
            )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    )


def expected_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )

    def get_min_doc_id(fingerprint):
        return min(
            (
                i
                for i, fp in doc_fingerprints
                if fp in components[fingerprint] and i is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(4, 2**16), (4, 7), (2, 30), (0, 30)]
)
def test_index_connected_components_match_brute_force(
    spark, as_if_large, max_distance, block_size
):
    rng, values = random.Random(block_size), {0, 1, 2**63, 2**64 - 1}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(4):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
            values.add(value)
    values |= {value ^ rng.getrandbits(24) << 20 for _ in range(300)}
    signed = [(value + 2**63) % 2**64 - 2**63 for value in values]
    fingerprints_df = create_df(spark, "fingerprint long", zip(signed))
    edges = collect_rows(spanning_edges(fingerprints_df, max_distance, block_size))
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_near_duplicate_pairs(signed, max_distance)
    )


def test_dense_codes_form_one_cluster_without_all_pairs_comparison():
    ranks = np.arange(2**17)
    assert not cluster_codes(ranks ^ ranks >> 1, max_distance=4).any()


def test_report_matches_brute_force(spark, medium_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_source_records(medium_dir, "documents")
    ]
    assert_rows_equal(near_duplicate_report(spark, medium_dir), expected_groups(rows))


def test_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows(40_000) + [
        (None, "X"),
        (95, generate_text(2, 40_000).upper() + " more"),
    ]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_rows_equal(groups_df, expected_groups(rows))


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    text_a = generate_text(2, 50)
    text_b = generate_text(3, 50)
    rows = [
        (4, long_text + " end"),
        (2, long_text),
        (None, long_text),
        (4, text_a),
        (9, text_a),
    ]
    rows += [(6, None), (7, " ")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (5, text_b), (5, text_b)])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(2, long_text), (4, text_a), (5, text_b), (6, None)],
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
