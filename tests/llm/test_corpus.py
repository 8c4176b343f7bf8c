"""Tests for excluding documents by ID and splitting batches into chunks. All texts are synthetic."""

from unittest.mock import Mock

import pyarrow as pa
import pytest

from millrace.llm.batches import chunks
from millrace.llm.corpus import exclude_ids
from millrace.llm.decontamination import drop_contaminated
from tests.llm.corpora import corpus
from tests.support import create_df, logged_events, rows, read_task_metrics


@pytest.mark.parametrize(
    "listed", [[], [None], [-1, 5, 5, 1 << 62, *range(100, 400, 2)]]
)
def test_excludes_only_listed_ids_despite_filter_collisions(
    spark, either_scale, monkeypatch, listed
):
    monkeypatch.setattr("millrace.llm.corpus._ID_FILTER_CELLS", 2)
    records = [
        (doc_id, f"text {doc_id}")
        for doc_id in (None, -1, -2, 5, 6, 1 << 62, *range(300))
    ]
    conflicting_renames = {"row": "cell", "rank": "bits"}
    ids_df = create_df(spark, [(doc_id,) for doc_id in listed], "doc_id long")
    actual_df = exclude_ids(
        corpus(spark, records).withColumnsRenamed(conflicting_renames), ids_df
    )
    expected_df = corpus(
        spark, [record for record in records if record[0] not in listed]
    ).withColumnsRenamed(conflicting_renames)
    assert actual_df.dtypes == expected_df.dtypes
    assert rows(actual_df) == rows(expected_df)


def test_retained_documents_are_not_shuffled(spark, large_scale, tmp_path):
    docs_df = corpus(spark, [(doc_id, f"text {doc_id}") for doc_id in range(5000)])
    matches_df = create_df(
        spark, [(doc_id,) for doc_id in range(0, 5000, 100)], "doc_id long"
    )
    with logged_events(spark, tmp_path / "log") as events:
        assert len(rows(drop_contaminated(docs_df, matches_df))) == 4950
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in read_task_metrics(events)
        )
        < 500
    )


def test_releases_unused_memory_after_each_chunk(monkeypatch):
    batch = pa.record_batch({"text": ["a" * 1000] * 3})
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    assert [len(chunk) for chunk in chunks([batch, batch], 2000)] == [2, 1, 2, 1]
    assert pool.release_unused.call_count == 4
