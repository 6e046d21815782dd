"""Test SimHash grouping against a brute-force pairwise comparison."""

import numpy as np
import pytest
import xxhash

from haulscope.llm.queries import near_copy_groups, read_table
from haulscope.llm.simhash import drop_near_duplicates, simhash_groups
from haulscope.session import MAX_BROADCAST_BYTES, overridden
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_df,
    lower_ascii,
    random_text,
    split,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = split(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.uint64(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    )
    bit_counts = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def groups_by_brute_force(rows, radius=3):
    fingerprints = np.uint64([reference_simhash(text) for _, text in rows])
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    labels, prev_labels = np.array([doc_id for doc_id, _ in rows]), None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(adjacency, labels, labels.max()).min(axis=1),
            labels,
        )
    return [
        (row[0], int(fingerprint), int(group))
        for row, fingerprint, group in zip(rows, fingerprints, labels)
    ]


def make_near_duplicate_chain():
    """Yield texts that each change one more word, so the first and last only match transitively."""
    words = random_text(1, 600).split()
    for i in range(150):
        words[i * 4] = f"new{i}"
        yield 1000 - i, " ".join(words)


ROWS = [
    *make_near_duplicate_chain(),
    *((n, random_text(n, 40)) for n in range(100, 200)),
    *((n, random_text(2, 30)) for n in range(200, 320)),
    *[
        (1, None),
        (2, ""),
        (3, "\n"),
        (4, "One"),
        (5, "oNE"),
        (6, "É b"),
        (7, "é b"),
        (7, "é b"),
    ],
    (8, random_text(8, 200_000)),
]


@pytest.mark.parametrize(
    ("radius", "tile_size", "pool_size", "broadcast_bytes"),
    [(3, 4096, 2**16, 10**8), (3, 4, 2**16, 0), (3, 2, 8, 10**8), (0, 16, 4, 10**8)],
)
def test_groups_match_brute_force_across_tile_and_pool_sizes(
    spark, radius, tile_size, pool_size, broadcast_bytes
):
    docs = with_conflicting_columns(make_df(spark, "documents", ROWS))
    with overridden(spark, {MAX_BROADCAST_BYTES: str(broadcast_bytes)}):
        actual = collect_sorted_rows(
            simhash_groups(docs, 3, radius, tile_size, pool_size)
        )
    expected = sorted(groups_by_brute_force(ROWS, radius))
    assert (
        sorted(
            (doc_id, fingerprint % 2**64, group)
            for doc_id, fingerprint, group in actual
        )
        == expected
    )


def test_transitive_matches_extend_beyond_hamming_radius():
    results_by_id = {
        doc_id: (fingerprint, group)
        for doc_id, fingerprint, group in groups_by_brute_force(ROWS)
    }
    assert any(
        (fingerprint ^ results_by_id[group][0]).bit_count() > 3
        for fingerprint, group in results_by_id.values()
    )


def test_keeps_one_document_per_group(spark):
    a, b = random_text(1, 50), random_text(2, 50)
    rows = [
        (5, a),
        (3, a.upper()),
        (3, a.upper()),
        (4, b),
        (None, b),
        (8, None),
        (9, ""),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, "documents", rows))
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(3, a.upper()), (4, b), (None, b), (8, None)],
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_sample_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in groups_by_brute_force(rows)
    ]
    assert_rows_equal(near_copy_groups(spark, sample_dir), expected)


def test_every_group_keeps_a_document_when_an_id_has_multiple_texts(spark):
    duplicate_text, distinct_text = sorted(random_text(seed, 60) for seed in (1, 2))
    rows = [
        (1, duplicate_text),
        (5, duplicate_text),
        (5, distinct_text),
        (5, distinct_text),
        (7, distinct_text),
    ]
    deduped_df = drop_near_duplicates(make_df(spark, "documents", rows))
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(1, duplicate_text), (5, distinct_text)]
    )
