import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchlens.llm import jobs, jobs_sql
from matchlens.llm.components import connected_components
from matchlens.llm.minhash import MinHash
from matchlens.llm.near_dedup import NearDuplicateDetector, assign_tiles_round_robin
from tests.llm.corpus import (
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    run_sql,
    shingles_of,
)
from tests.support import assert_same_rows


def brute_force(rows, percent):
    shingle_sets = [(doc_id, shingles_of(text)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        overlap = len(left_set & right_set)
        if 100 * overlap >= percent * (len(left_set) + len(right_set) - overlap):
            low, high = sorted((component[left_id], component[right_id]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return sort_rows(
        (doc_id, len(shingles), component[doc_id], doc_id == component[doc_id])
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for edit in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", f"edit{seed}x{edit}"])
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_similarity_estimates_correct_for_hash_collisions(bits):
    minhash = MinHash(bands=500, bits=bits)
    text = generate_text(400, 1)
    texts = [
        text,
        apply_random_edits(text, 5, 1),
        apply_random_edits(text, 30, 2),
        generate_text(400, 2),
    ]
    signatures = minhash.signatures(
        minhash.minima(*minhash.shingle_sets(pa.array(texts)))
    )
    exact_jaccard = [
        len(shingles_of(text) & other) / len(shingles_of(text) | other)
        for other in map(shingles_of, texts)
    ]
    assert signatures.shape[1] == -(-minhash.size * bits // 64)
    assert minhash.similarity(signatures[0], signatures) == pytest.approx(
        exact_jaccard, abs=0.06
    )


def test_edge_case_rows_and_pairs_at_threshold(spark):
    words = generate_text(104, 7).split()
    rows = make_edge_case_rows() + [
        (50, " ".join(words)),
        (51, " ".join(words[:89])),
        (52, " ".join(words[16:])),
    ]
    rows += [
        (60, "ONE"),
        (61, "a b"),
        (62, "A\tB "),
        (63, "a b c"),
        (64, "É"),
        (65, "é"),
        (None, "one"),
    ]
    actual = NearDuplicateDetector(85).find(documents(spark, rows)).collect()
    assert sort_rows(actual) == brute_force(rows, 85)
    assert {(row.doc_id, row.component_id) for row in actual if not row.kept} == {
        (12, 11),
        (51, 50),
        (60, 3),
        (62, 61),
    }


@pytest.mark.parametrize(
    "percent, documents_per_block", [(85, 4), (80, 16), (85, 1024)]
)
def test_skewed_buckets_match_brute_force(
    spark, many_slices, percent, documents_per_block
):
    base = generate_text(150, 1)
    boilerplate = generate_text(100, 2)
    chain = generate_text(400, 3).split()
    texts = [
        apply_random_edits(base, 2 + seed % 3 - (seed % 30 == 0), seed)
        for seed in range(150)
    ]
    texts += [
        f"{boilerplate} {generate_text(8 + seed % 30, 100 + seed % 50)}"
        for seed in range(70)
    ]
    texts += [" ".join(chain[start : start + 150]) for start in range(0, 250, 8)] + [
        generate_text(50, 4)
    ] * 100
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    actual_df = NearDuplicateDetector(
        percent, documents_per_block=documents_per_block
    ).find(documents(spark, rows))
    assert sort_rows(actual_df.collect()) == brute_force(rows, percent)


def test_tiles_of_skewed_hub_are_partitioned_evenly(spark):
    tiles_df = spark.range(2200).selectExpr("7L AS hub", "id % 22 AS tile")
    partition_counts_df = (
        assign_tiles_round_robin(tiles_df, 11).groupBy(F.spark_partition_id()).count()
    )
    assert [row["count"] for row in partition_counts_df.collect()] == [200] * 11


def test_connected_components_of_long_chain_and_large_star(spark, many_slices):
    chain = random.Random(1).sample(range(500), 500)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 2000)),
        (7000, 7000),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    ).collect()
    expected = [(node, 0) for node in range(1, 500)] + [
        (node, 1000) for node in (*range(1001, 2000), 5000)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicateDetector().find(documents(spark, [])).count() == 0


def test_job_matches_sql(spark, medium_dir):
    assert_same_rows(
        jobs.near_copies(spark, medium_dir), run_sql(jobs_sql.NEAR_COPIES, medium_dir)
    )
