"""Tests for line-level deduplication over sliding windows."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    with_conflicting_columns,
)
from tests.traffic import get_physical_plan
from trackmart.llm import jobs
from trackmart.llm.line_dedup import remove_repeated_lines
from trackmart.specifications import load_specification


def brute_force_line_dedup(rows: list[tuple], window_lines: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        non_blank_lines = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.encode().strip())
        ]
        removed_indices = set()
        for start in range(len(non_blank_lines) - window_lines + 1):
            line_indices, window = zip(*non_blank_lines[start : start + window_lines])
            if window in seen:
                removed_indices.update(range(line_indices[0], line_indices[-1] + 1))
            seen.add(window)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append((doc_id, text and deduplicated_text, len(removed_indices)))
    return results


def run_line_dedup(docs, window_lines=3) -> list[tuple]:
    result = remove_repeated_lines(docs, window_lines)
    return sorted_rows(result.select("doc_id", "text", "removed_lines").collect())


def test_overlapping_windows_merge_into_spans(spark):
    rows = [
        (1, "a\nb\nc\nd\ne"),
        (2, "x\n a\r\nb\n\nc\nd\ny\nc\nd\ne\na\nb"),
        (3, "a\nb\nc\nd\ne"),
    ]
    result = remove_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert [(row.text, list(map(tuple, row.removed_spans))) for row in result] == [
        ("a\nb\nc\nd\ne", []),
        ("x\ny\na\nb", [(1, 5), (7, 9)]),
        ("", [(0, 4)]),
    ]


@pytest.mark.parametrize("window_lines", [1, 3])
def test_matches_brute_force_on_skewed_data(spark, cluster_plans, window_lines):
    rng = random.Random(2)
    lines = ["a", "b", "c", " a", "b\r", "", " ", "é", "hot\nhot\nhot"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(300)]
    long_text = "\n".join(str(rng.randrange(60)) for _ in range(60_000))
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, long_text]))
    expected = brute_force_line_dedup(rows, window_lines)
    assert run_line_dedup(
        documents(spark, rows).repartition(4), window_lines
    ) == sorted_rows(expected)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (None, "a\nb\nc\nown"),
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (5, "x\ny\nz"),
        (None, None),
    ]
    expected = [(None, "own", 3), *((*row, 0) for row in rows[1:])]
    assert run_line_dedup(documents(spark, rows)) == sorted_rows(expected)


def test_line_removal_stage_has_no_sort_or_aggregate(spark, cluster_plans):
    rows = [(1, "a\nb\nc"), (None, "a\nb\nc\nx"), (None, "y\na\nb\nc")]
    docs = documents(spark, rows)
    plan = get_physical_plan(remove_repeated_lines(docs))
    operators = re.findall(r"- (\w+Join|Exchange|Sort|\w+Aggregate)\b", plan)
    assert operators[:3] == ["ShuffledHashJoin", "Exchange", "Exchange"]
    assert "LeftOuter, BuildRight" in plan
    assert run_line_dedup(docs) == sorted_rows(
        [(1, "a\nb\nc", 0), (None, "x", 3), (None, "y", 3)]
    )


def test_preserves_extra_columns_with_conflicting_names(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc")]
    docs = with_conflicting_columns(documents(spark, rows), "removed_lines")
    assert remove_repeated_lines(docs).columns == [*docs.columns, "removed_spans"]
    assert run_line_dedup(docs) == [(1, "a\nb\nc", 0), (2, "", 3)]


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(documents(spark, [])) == []


def test_sample_corpus_matches_sql_spec_without_python_udfs(spark, larger_sample_dir):
    result = jobs.deduplicated_lines(spark, larger_sample_dir)
    connection = duckdb.connect()
    connection.register(
        "documents", pq.read_table(f"{larger_sample_dir}/documents.parquet")
    )
    expected = pa.table(connection.sql(load_specification(jobs.deduplicated_lines)))
    assert sum(expected["removed_lines"].to_pylist()) > 0
    assert_same_table(result, expected)
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )
