"""Tests for mixing sources according to target weights."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.traffic import get_physical_plan
from trackmart.llm import jobs
from trackmart.llm.mixing import (
    MixConfig,
    mix_sources,
    named_weights,
    plan_mix,
    compute_source_targets,
)

COLUMNS = "doc_id long, text string, source string"


def reference_targets(
    sizes: dict, weights: dict, share: float, max_repeats: int
) -> dict:
    """Compute target sizes by iteratively redistributing the excess from capped sources."""
    targets, remaining_budget = {}, share * sum(sizes.values())
    while uncapped_sources := [source for source in sizes if source not in targets]:
        size_per_weight = remaining_budget / sum(
            weights[source] for source in uncapped_sources
        )
        over_cap = [
            s
            for s in uncapped_sources
            if size_per_weight * weights[s] > max_repeats * sizes[s]
        ]
        if not over_cap:
            return targets | {
                source: size_per_weight * weights[source] for source in uncapped_sources
            }
        targets |= {source: max_repeats * sizes[source] for source in over_cap}
        remaining_budget -= sum(targets[source] for source in over_cap)
    return targets


def assert_matches_reference_plan(plan: list, rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    assert sorted_rows(
        (row.doc_id, row.source, row.size) for row in plan
    ) == sorted_rows(doc_sizes)
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    names = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, 1.5, 2
    )
    for source, source_rows in by_source.items():
        rate = targets[source] / (sizes[source] or 1)
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert row.copies in (math.floor(rate), math.ceil(rate))
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - targets[source]) <= max(
            row.size for row in source_rows
        )


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["B", "a", "ｚ", "🎵", "", None]
    rows = [
        (i, "w " * rng.choice([1, 3, 3, 3, 40, 700]), rng.choice(sources))
        for i in range(600)
    ]
    rows += [(None, text, "a") for text in EDGE_CASE_TEXTS]
    return [*rows, *rows[:30], (700, None, "wordless"), (701, "w " * 200_000, "hot")]


def test_sample_corpus_mix_matches_targets(spark, larger_sample_dir):
    result = jobs.source_mix(spark, larger_sample_dir)
    plan = result.collect()
    rows = read_table_rows(larger_sample_dir, "documents", "doc_id", "text", "source")
    assert_matches_reference_plan(plan, rows)
    assert all(row.taken == row.size * row.copies for row in plan)
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_edge_case_mix_is_independent_of_partitioning(spark, cluster_plans):
    docs = with_conflicting_columns(
        make_df(spark, make_edge_case_rows(), COLUMNS), "Copies"
    )
    plan = plan_mix(docs, jobs.MIX_CONFIG).collect()
    assert_matches_reference_plan(plan, make_edge_case_rows())

    mixed_df = mix_sources(docs.repartition(5), jobs.MIX_CONFIG)
    assert mixed_df.dtypes == docs.dtypes
    planned_copies = Counter()
    for row in plan:
        planned_copies[row.doc_id, row.size, row.source] += row.copies
    sampled_rows = mixed_df.collect()
    assert set(sampled_rows) <= set(docs.collect())
    doc_sizes = (
        (row.doc_id, len((row.text or "").encode().split()), row.source)
        for row in sampled_rows
    )
    assert Counter(doc_sizes) == +planned_copies


@pytest.mark.parametrize(
    "share, expected",
    [
        (0.1, {"a": 20.0, "b": 75.0, None: 25.0}),
        (1.0, {"a": 20.0, "b": 200.0, None: 980.0}),
        (9.0, {"a": 20.0, "b": 200.0, None: 2000.0}),
    ],
)
def test_redistributes_excess_from_capped_sources(spark, share, expected):
    sizes = [("a", 10), ("b", 100), (None, 1000), ("unnamed", 90)]
    config = MixConfig(named_weights({"a": 6, "b": 3, None: 1}), share)
    targets = compute_source_targets(
        make_df(spark, sizes, "source string, source_size long"), config
    )
    actual = dict(targets.select("source", "target").collect())
    assert actual == pytest.approx({**expected, "unnamed": 0.0})


def test_seed_changes_sample_but_not_sampling_rate(spark):
    docs = make_df(spark, [(i, "one two", "only") for i in range(100)], COLUMNS)
    configs = (
        MixConfig(named_weights({"only": 1}), share=0.25, seed=seed) for seed in (0, 1)
    )
    first_ids, second_ids = (
        {row.doc_id for row in mix_sources(docs, config).collect()}
        for config in configs
    )
    assert len(first_ids) == len(second_ids) == 25 and first_ids != second_ids


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(make_df(spark, [], COLUMNS), jobs.MIX_CONFIG).collect() == []
