from collections import Counter
from itertools import compress, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchlens.llm import jobs, mixing, tables
from matchlens.llm.flow import allocate_capped_shares, solve_min_cost_flow
from matchlens.llm.mixing import cyclic_weights, plan_mix
from tests.llm.corpus import (
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

GROUPS = st.lists(
    st.sampled_from(["a", "b", "c", "ab", "bc", "ac", "abc"]), min_size=1, max_size=4
)


def test_share_above_source_cap_is_redistributed():
    weights = {"a": 3, "b": 2, "c": 1, None: 0}
    caps = {"a": 6, "b": 30, "c": 100, None: 9}
    assert allocate_capped_shares(60, weights, caps) == {
        "a": 6,
        "b": 30,
        "c": 24,
        None: 0,
    }


@settings(max_examples=150, deadline=None)
@given(GROUPS, st.tuples(*[st.integers(0, 12)] * 3))
def test_solver_finds_min_cost_max_flow(group_sources, quota_values):
    quotas = dict(zip("abc", quota_values))

    def is_feasible(allocation):
        return all(
            sum(compress(allocation, subset))
            <= sum(quotas[name] for name in {*"".join(compress(group_sources, subset))})
            for subset in product((0, 1), repeat=len(allocation))
        )

    def objective(allocation):
        return -sum(allocation), sum(amount**2 for amount in allocation)

    flows = solve_min_cost_flow(
        [8] * len(group_sources), group_sources, quotas, max_passes=1
    )
    optimal = next(
        filter(
            is_feasible,
            sorted(product(range(9), repeat=len(group_sources)), key=objective),
        )
    )
    assert objective([sum(flow.values()) for flow in flows]) == objective(optimal)
    assert all(amount >= 0 for flow in flows for amount in flow.values())
    assert all(
        sum(flow.get(name, 0) for flow in flows) <= quota
        for name, quota in quotas.items()
    )


def test_shared_documents_are_assigned_to_avoid_oversampling(spark):
    tags = F.when(F.col("id") < 1000, F.lit(["web"])).when(
        F.col("id") < 1800, F.lit(["web", "news", "web"])
    )
    tags = tags.when(F.col("id") < 2000, F.lit(["news"]))
    docs = spark.range(2100).select(F.col("id").alias("doc_id"), tags.alias("tags"))
    mix = plan_mix(
        docs,
        {"web": 1, "news": 1},
        sources=F.col("tags"),
        size=F.lit(10),
        share=20 / 21,
    )
    assert dict(mix.quotas.select("source", "routed").collect()) == {
        "web": 10_000,
        "news": 10_000,
    }
    assignments = dict(
        mix.with_copies(docs, drawn_for="drawn_for")
        .select("doc_id", "drawn_for")
        .collect()
    )
    assert [assignments[doc_id] for doc_id in range(2100)] == [["web"]] * 1000 + [
        ["news"]
    ] * 1000 + [[]] * 100


def test_handles_edge_case_rows_and_skewed_sources(spark, monkeypatch):
    rows = [
        (
            100 + n,
            generate_text(5 + n % 20, n),
            None,
            ("Z", "a", "a", "a", "é", None)[n % 6],
        )
        for n in range(600)
    ]
    rows += [
        (doc_id, text, None, "tiny")
        for doc_id, text in make_edge_case_rows()
        if len(text or "") < 5000
    ]
    rows += [(999, "", None, "void")]
    docs, sizes = documents(spark, rows), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    mix = plan_mix(docs, cyclic_weights)
    unit_share = (sizes.total() - 3 * sizes["tiny"]) / 8
    targets = {
        "Z": unit_share,
        "a": 2 * unit_share,
        "tiny": 3 * sizes["tiny"],
        "void": 0,
        "é": 2 * unit_share,
        None: 3 * unit_share,
    }
    assert dict(mix.quotas.select("source", "target").collect()) == pytest.approx(
        targets
    )

    mixed = mix.take(docs).collect()
    assert mix.take(docs).columns == docs.columns and {row[:4] for row in mixed} <= set(
        rows
    )
    assert all(
        count <= 3 * rows.count(row)
        for row, count in Counter(row[:4] for row in mixed).items()
    )
    for source, target in targets.items():
        assert (
            abs(
                sum(len(split_words(row.text)) for row in mixed if row.source == source)
                - target
            )
            <= 5
        )

    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    reordered = documents(spark, rows[::-1], 7)
    assert sort_rows(
        plan_mix(reordered, cyclic_weights).take(reordered).collect()
    ) == sort_rows(mixed)
    assert sort_rows(
        plan_mix(docs, cyclic_weights, seed=1).take(docs).collect()
    ) != sort_rows(mixed)


def test_single_source_keeps_each_row_once_including_long_documents(spark):
    docs = documents(spark, make_edge_case_rows())
    assert sort_rows(plan_mix(docs, cyclic_weights).take(docs).collect()) == sort_rows(
        docs.collect()
    )


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, cyclic_weights).take(docs).count() == 0


def test_rejects_too_many_source_combinations(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 1)
    with pytest.raises(ValueError, match="combinations of sources"):
        plan_mix(
            documents(spark, [(1, "x", None, "a"), (2, "y", None, "b")]), cyclic_weights
        )


def test_job_meets_source_targets_within_tolerance(spark, medium_dir):
    results = jobs.source_mix(spark, medium_dir).toPandas()
    source_totals = results.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max", "source_size": "max"}
    )
    assert (
        results["doc_id"].is_unique and (results["taken"] <= 3 * results["size"]).all()
    )
    assert source_totals["size"].equals(source_totals["source_size"])
    assert source_totals["target"].sum() == pytest.approx(results["size"].sum())
    assert ((source_totals["taken"] / source_totals["target"] - 1).abs() < 0.01).all()
