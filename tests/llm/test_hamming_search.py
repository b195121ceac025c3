import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens.llm import hamming_search, jobs, jobs_sql
from matchlens.llm.hamming_search import (
    MultiIndex,
    find_nearest_codes,
    binarize_embeddings,
)
from tests.llm.corpus import sort_rows, run_sql
from tests.support import assert_same_rows, physical_plan


@pytest.mark.parametrize(
    "size, width, k", [(1, 8, 3), (5, 1, 5), (400, 1, 7), (3000, 8, 10), (300, 33, 4)]
)
def test_index_search_matches_brute_force(monkeypatch, size, width, k):
    monkeypatch.setattr(hamming_search, "CANDIDATES_AT_ONCE", 5000)
    rng = np.random.default_rng(size)
    codes = rng.integers(256, size=(size, width), dtype=np.uint8)
    queries = np.concatenate(
        [rng.integers(256, size=(30, width), dtype=np.uint8), codes[:3], ~codes[:3]]
    )
    pairwise_distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    distances, indices = MultiIndex(codes).search(queries, k)
    assert (
        indices.tolist()
        == np.argsort(pairwise_distances, axis=1, kind="stable")[:, :k].tolist()
    )
    assert distances.tolist() == np.sort(pairwise_distances, axis=1)[:, :k].tolist()


def test_search_terminates_early_for_close_neighbours(monkeypatch):
    codes = np.random.default_rng(1).integers(256, size=(20_000, 8), dtype=np.uint8)
    candidate_counts = []
    original_keep_best = hamming_search._keep_best

    def spy_keep_best(top_k, query_indices, candidates):
        candidate_counts.append(len(candidates))
        original_keep_best(top_k, query_indices, candidates)

    monkeypatch.setattr(hamming_search, "_keep_best", spy_keep_best)
    distances, _ = MultiIndex(codes).search(
        codes[:10] ^ np.uint8([1, 0, 4, 0, 0, 0, 0, 16]), 1
    )
    assert (distances == 3).all() and sum(candidate_counts) < 200


def test_distance_limit_preserves_neighbours_within_limit():
    rng = np.random.default_rng(2)
    codes = rng.integers(256, size=(2000, 4), dtype=np.uint8)
    limits = rng.integers(12, size=200)
    index, queries = MultiIndex(codes), ~codes[:200]
    (distances, indices), (limited_distances, limited_indices) = index.search(
        queries, 6
    ), index.search(queries, 6, limits)
    within_limit = distances <= limits[:, None]
    assert (
        0 < within_limit.mean() < 1
        and (within_limit == (limited_distances <= limits[:, None])).all()
    )
    assert (limited_indices[within_limit] == indices[within_limit]).all()


@pytest.mark.parametrize("wave_growth", [2, 8])
def test_handles_edge_case_codes_across_shards(spark, monkeypatch, wave_growth):
    monkeypatch.setattr(hamming_search, "WAVE_GROWTH", wave_growth)
    rng = random.Random(1)
    codes = {
        vec_id: b"hot" if vec_id % 3 == 0 else rng.randbytes(3)
        for vec_id in range(-5, 300)
    } | {300: b"h"}
    rows = [
        *codes.items(),
        (7, codes[7]),
        (8, b"\xff\xff\xff"),
        (None, b"hot"),
        (310, None),
        (320, b""),
    ]
    df = spark.createDataFrame(rows, "vec_id bigint, code binary").withColumns(
        {"shard": F.lit(1), "rank": F.lit(2)}
    )
    int_codes = {
        vec_id: int.from_bytes(code.ljust(3, b"\0")) for vec_id, code in codes.items()
    }
    expected = []
    for query_id in (vec_id for vec_id in codes if vec_id % 5 == 0):
        nearest = sorted(
            ((int_codes[query_id] ^ int_codes[other_id]).bit_count(), other_id)
            for other_id in codes
            if other_id != query_id
        )
        expected += [
            (query_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(nearest[:4], 1)
        ]
    actual = find_nearest_codes(
        df, df.filter("vec_id % 5 = 0"), 4, codes_per_shard=70, queries_per_block=16
    )
    assert sort_rows(actual.collect()) == sort_rows(expected)


def test_handles_few_or_no_codes(spark):
    codes = spark.createDataFrame(
        [(1, b"\x00"), (2, b"\xff")], "vec_id bigint, code binary"
    )
    assert sort_rows(find_nearest_codes(codes, codes).collect()) == [
        (1, 1, 2, 8),
        (2, 1, 1, 8),
    ]
    assert (
        find_nearest_codes(codes.limit(0), codes).count()
        == find_nearest_codes(codes, codes.limit(0)).count()
        == 0
    )


def test_search_does_not_reshuffle_tiles(spark):
    codes = spark.createDataFrame([(1, b"a"), (2, b"b")], "vec_id bigint, code binary")
    plan = physical_plan(find_nearest_codes(codes, codes))
    assert plan[plan.index("CoGroups") :].count("Exchange") == 2


def test_binarizes_embeddings_by_sign(spark):
    rows = [
        (1, [1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.0, 0.0, 3.0]),
        (2, None),
        (3, []),
        (4, [0.5]),
    ]
    codes = binarize_embeddings(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").coalesce(1)
    )
    assert dict(codes.collect()) == {1: b"\x84\x80", 2: None, 3: None, 4: b"\x80"}


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.nearest_embeddings(spark, medium_dir),
        run_sql(jobs_sql.NEAREST_EMBEDDINGS, medium_dir),
    )
