"""Check that streaming jobs match the model regardless of batch boundaries, crashes and replays."""

import os
from dataclasses import asdict, replace
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from lakeward.streaming.runner import StreamJob
from tests.helpers import (
    append_file,
    assert_same_rows,
    data_folder,
    submit_selected_tests,
)
from tests.model import expected
from tests.model.lake import LakeModel
from tests.odd_lake import write_lake
from tests.test_plans import run

STREAMING_PLANS = [
    "ingest_then_repair",
    "repair_all_tables",
    "ingest_all_topics",
    "apply_in_source_order",
    "bootstrap_then_stream",
    "stream_commit_deltas",
    "stream_level_totals",
    "forward_rekeyed_feed",
    "resume_committed",
    "stream_drop_resends",
    "stream_feed_stalls",
    "stream_late_changes",
    "stream_reject_alerts",
    "stream_transactions",
    "stream_window_counts",
]
ORDER_TEST_PLANS = [
    "repair_stream",
    "repair_encrypted_stream",
    "repair_all_tables",
    "stream_commit_deltas",
    "stream_drop_resends",
    "stream_feed_stalls",
    "stream_late_changes",
]


def in_order(log):
    """Split the log into three batches, each boundary between a message and its prompt resend."""
    resend_indices = [
        index
        for index, (first, second) in enumerate(pairwise(log), start=1)
        if first.payload == second.payload
        and (second.appended_at - first.appended_at).seconds < 4
    ]
    boundaries = [
        0,
        resend_indices[len(resend_indices) // 3],
        resend_indices[2 * len(resend_indices) // 3],
        len(log),
    ]
    return [log[start:end] for start, end in pairwise(boundaries)]


def backwards(log):
    return [log[len(log) // 2 :], log[: len(log) // 2]]


def by_partition(log):
    return expected.grouped(log, lambda message: message.partition_id == 0).values()


BATCH_SPLITTERS = {
    splitter.__name__: splitter for splitter in (in_order, backwards, by_partition)
}
CASES = [
    f"{name}-{strategy}"
    for strategy in BATCH_SPLITTERS
    for name in (STREAMING_PLANS if strategy == "in_order" else ORDER_TEST_PLANS)
]


@pytest.fixture(scope="module")
def cut_lakes(tmp_path_factory):
    """Build one copy of the lake per batch splitter, with both logs split into files."""
    lakes = {}
    for strategy, splitter in BATCH_SPLITTERS.items():
        folder = tmp_path_factory.mktemp(strategy)
        lakes[strategy] = lake = LakeModel(
            write_lake(folder, like=data_folder("sf0.001"), seed=2)
        )
        for name, log in (("change_feed", lake.feed), ("error_feed", lake.letters)):
            os.remove(folder / f"{name}.parquet")
            for batch in splitter(log):
                append_file(folder / f"{name}.parquet", list(map(asdict, batch)))
    return lakes


@pytest.fixture(scope="module")
def results(request, spark, cut_lakes):
    """Run the plans with one file per batch, crashing each job once after it writes batch 1."""
    original_catch_up = StreamJob.catch_up

    def catch_up_with_crash(job, session):
        class CrashingJob(type(job)):
            def process(self, batch):
                super().process(batch)
                if batch.number == 1:
                    raise OSError("crash before the batch is recorded")

        job_kwargs = vars(job) | {"source": replace(job.source, files_per_batch=1)}
        with pytest.raises(StreamingQueryException, match="crash before"):
            original_catch_up(CrashingJob(**job_kwargs), session)
        original_catch_up(type(job)(**job_kwargs), session)

    def run_case(case):
        plan_name, strategy = case.split("-")
        return run(spark, plan_name, cut_lakes[strategy].folder)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "catch_up", catch_up_with_crash)
        yield from submit_selected_tests(request, run_case)


@pytest.mark.parametrize("name", CASES)
def test_results_are_unaffected_by_batching_and_crash_recovery(
    name, results, cut_lakes
):
    model = getattr(expected, name.split("-")[0])
    assert_same_rows(results[name].result(), model(cut_lakes["in_order"]))
