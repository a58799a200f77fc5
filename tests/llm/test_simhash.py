import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from stockflow.llm import queries, simhash
from stockflow.llm.batches import word_runs
from stockflow.operators.frames import create_local_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, read_sample_rows

MASK_64_BITS = 2**64 - 1


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts]
    bits = "".join(f"{value:064b}" for value in hashes)
    return int(
        "".join("01"[2 * bits[bit::64].count("1") > len(hashes)] for bit in range(64)),
        2,
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & MASK_64_BITS).bit_count() <= max_distance
    ]


def reference_simhash_dedup(rows):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    fingerprints = {value for _, value in doc_fingerprints}
    components = reference_components(fingerprints, find_close_pairs(fingerprints, 2))
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, value in doc_fingerprints
            if value in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_sample_near_duplicates_match_brute_force(spark, sample_dir):
    expected = reference_simhash_dedup(
        tuple(doc.values()) for doc in read_sample_rows(sample_dir)
    )
    actual_df = queries.find_near_duplicates(spark, sample_dir)
    assert_rows_equal(
        actual_df,
        [(doc_id, f"{value:016x}", group) for doc_id, value, group in expected],
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    [(expected,)] = spark.range(1).select(xxhash64(lit("ab É"))).collect()
    assert simhash.fingerprint(" AB\tÉ\n".encode()) == expected


def test_shingles_span_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(simhash, "word_runs", lambda text: word_runs(text, size=3))
    for num_words in (0, 1, 2, 3, 4, 50):
        text = generate_text(num_words, num_words).replace(" ", "      ")
        assert simhash.fingerprint(
            text.encode()
        ) & MASK_64_BITS == reference_fingerprint(text)


@pytest.mark.parametrize("distance", range(6))
def test_every_close_pair_matches_on_at_least_one_band(distance):
    for differing in combinations(range(8), distance):
        assert any(
            set(band).isdisjoint(differing)
            for band in simhash.build_band_layouts(distance)
        )


@pytest.mark.parametrize("distance, tile_rows", [(2, 4096), (2, 9), (3, 30)])
def test_similarity_edges_give_same_components_as_all_close_pairs(
    spark, distance, tile_rows
):
    rng = random.Random(distance)
    unsigned = [rng.getrandbits(64) for _ in range(12)]
    while len(unsigned) < 900:
        flipped_bits = rng.sample(range(rng.choice([24, 64])), rng.randint(1, 5))
        unsigned.append(rng.choice(unsigned) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = {value - (value >> 63 << 64) for value in unsigned}
    df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.build_similarity_edges(df, distance, tile_rows).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    edges = simhash.build_similarity_edges(
        spark.range(2048).selectExpr("id AS fingerprint")
    ).collect()
    assert (
        len(edges) < 6 * 2048
        and len(reference_components(range(2048), edges)[0]) == 2048
    )


def test_edge_case_rows_deduplicate_to_one_row_per_group(odd_docs):
    expected = list(reference_simhash_dedup(EDGE_CASE_ROWS))
    actual = simhash.near_duplicates(odd_docs).collect()
    assert_rows_equal(
        [(doc_id, value & MASK_64_BITS, group) for doc_id, value, group in actual],
        expected,
    )
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(group,) for _, group in {row[1:] for row in expected}],
    )


def test_empty_input_produces_no_groups(no_docs):
    assert simhash.near_duplicates(no_docs).collect() == []
