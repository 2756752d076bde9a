"""Check SimHash fingerprints, tiling and connected components against reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from risecast.llm.components import find_connected_components, reduce_to_spanning_edges
from risecast.llm.corpus import read_corpus
from risecast.llm.queries import near_duplicates
from risecast.llm.simhash import (
    build_cell_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
    build_tile_pairs,
)
from risecast.sources.tables import create_small_df
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_by_doc_id,
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_records

UINT64_MASK = (1 << 64) - 1


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(1, len(words) - 2)) if words else []
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count() <= radius
    ]


def test_near_duplicates_query_matches_brute_force(spark, tiny_dir):
    docs = collect_by_doc_id(read_corpus(spark, tiny_dir))
    fingerprints = {
        doc_id: reference_simhash(row["text"]) for doc_id, row in docs.items()
    }
    roots = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert len(set(roots.values())) < len(roots)
    assert collect_by_doc_id(near_duplicates(spark, tiny_dir)) == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": roots[doc_id],
        }
        for doc_id in fingerprints
    }


@pytest.mark.parametrize("radius", [1, 3])
def test_small_tiles_in_skewed_cells_preserve_connectivity(spark, radius):
    rng = random.Random(radius)
    values = [0, UINT64_MASK, 0x0123456789ABCDEF]
    for _ in range(600):
        flipped_bits = rng.sample(range(24, 64), rng.randint(1, 6))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    signed_values = {value - (value >> 63 << 64) for value in values}
    nodes_df = create_small_df(
        spark, [(value,) for value in signed_values], "fingerprint long"
    )
    edges = [
        tuple(row.values())
        for row in collect_records(
            find_near_duplicate_edges(nodes_df, radius, tile_size=8)
        )
    ]
    expected = find_near_duplicate_pairs(
        {value: value for value in signed_values}, radius
    )
    assert reference_components(signed_values, edges) == reference_components(
        signed_values, expected
    )


@pytest.mark.parametrize(
    "fingerprints, count", [(0, 4), (10**7, 4), (10**10, 10), (10**12, 20)]
)
def test_any_three_bit_difference_leaves_a_mask_unaffected(fingerprints, count):
    masks = build_cell_masks(fingerprints, radius=3, tile_size=1024)
    assert len(masks) == count
    for differing_bits in map(sum, combinations([1 << bit for bit in range(64)], 3)):
        assert not all(mask & differing_bits for mask in masks)


def test_prunes_tile_pairs_when_popcount_gap_exceeds_radius(spark):
    schema = "cell long, tile long, fewest_ones int, most_ones int, members array<long>"
    rows = [
        (1, 0, 1, 1, [1]),
        (1, 1, 4, 4, [15]),
        (1, 2, 5, 5, [31]),
        (2, 0, 2, 2, [3]),
    ]
    pairs = collect_records(
        build_tile_pairs(create_small_df(spark, rows, schema), radius=3)
    )
    assert sorted((*pair["left"], *pair["right"]) for pair in pairs) == [
        (1, 15),
        (15, 31),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(100, 250)),
        (1000, 1000),
        (500, 100),
    ]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    expected = {node: root for node, root in roots.items() if node != root}
    actual = collect_records(
        find_connected_components(create_small_df(spark, edges, "a long, b long"))
    )
    assert sorted((row["node"], row["root"]) for row in actual) == sorted(
        expected.items()
    )
    assert dict(reduce_to_spanning_edges(np.array(edges).T).T.tolist()) == expected


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (5, random_text("long", 60_000).upper().swapcase() + " more", "c"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "fingerprint", "text_hash", "_copy_no"
    )
    groups = collect_records(find_near_duplicate_groups(docs_df))
    expected_blank = [(9001, 9001), (9002, 9001), (9003, 9001), (None, 9001)]
    expected_non_blank = [
        (None, None),
        *[(9004, 9004)] * 3,
        (9005, 5),
        (5, 5),
        (9006, 9006),
        (9007, 9007),
    ]
    assert Counter((r["doc_id"], r["component_id"]) for r in groups) == Counter(
        expected_blank + expected_non_blank
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    plan_above_scan, _ = physical_plan(deduplicated_df).split("LocalTableScan", 1)
    assert plan_above_scan.count("Exchange") == 1
    result = collect_records(deduplicated_df)
    assert Counter(r["doc_id"] for r in result) == Counter(
        [9001, None, 9004, 9004, 5, 9006, 9007]
    )
    assert_extra_columns_preserved(result)


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
