"""Test the tracker jobs batch by batch, using synthetic patients, readings and malformed records."""

from datetime import date, datetime
from random import Random

import pytest

from millrace.errors import RuleViolation
from millrace.plans.landing.flow_log import publish_write_metrics
from millrace.plans.trackers.continuous import ContinuousPipeline
from millrace.plans.trackers.drift import compute_column_completeness
from millrace.plans.trackers.layers import CATALOG_NAMES, TrackerLayers
from millrace.plans.trackers.live import DeviceCounts, WindowedAverages
from millrace.plans.trackers.quality import (
    load_validated_batches,
    quarantine_invalid_readings,
)
from millrace.session import session_settings, make_unique_name
from millrace.streaming.ingest import SPLITTABLE_CSV, ingest_files
from millrace.tables import Table
from tests.samples import make_reading
from tests.support import (
    to_sorted_rows,
    create_df,
    write_landing_file,
    logged_events,
    get_physical_plan,
    rows,
    read_task_metrics,
)

SECONDS_PER_DAY = 86_400
FIRST, SECOND = date(1970, 1, 1), date(1970, 1, 2)


def create_numbered_lines_df(spark, *batches):
    records = [
        (f"{batch_no}.json", line_no, batch_no, line)
        for batch_no, lines in enumerate(batches)
        for line_no, line in enumerate(lines)
    ]
    return create_df(
        spark, records, "file_name string, line_no bigint, batch_no int, line string"
    )


@pytest.fixture
def storage(tmp_path) -> str:
    return str(tmp_path / "storage")


@pytest.fixture
def patients(tmp_path) -> str:
    return write_landing_file(
        tmp_path / "patients",
        "list.csv",
        "mrn,name",
        '1,"Lee, Ann"',
        "2,Bo",
        "pending,Cy",
    )


def test_refresh_ingests_late_readings_without_duplicates(
    spark, tmp_path, storage, patients
):
    source = write_landing_file(
        tmp_path / "in",
        "1.json",
        make_reading(1, 5, 60),
        make_reading(2, SECONDS_PER_DAY, 70),
        make_reading(1, 6, -1),
        "link lost",
    )
    TrackerLayers(spark, storage).refresh(source, patients)
    write_landing_file(
        tmp_path / "in", "2.json", make_reading("1", 7, "90"), make_reading(3, 7, 50)
    )
    pipeline = TrackerLayers(spark, storage)
    pipeline.refresh(source, patients, "late")
    pipeline.refresh(source, patients, "idle")

    assert rows(pipeline.daily_averages()) == [
        (1, "Lee, Ann", FIRST, 75.0),
        (2, "Bo", SECOND, 70.0),
    ]
    assert rows(pipeline.daily_averages(SECOND, SECOND)) == [(2, "Bo", SECOND, 70.0)]
    assert (
        "PushedFilters: [IsNotNull(reading_date), GreaterThanOrEqual"
        in get_physical_plan(pipeline.daily_averages(SECOND))
    )
    assert rows(pipeline.run_log()) == [
        (1, None, 4, 2, 2, 4, 2, 2),
        (2, "late", 2, 1, 0, 6, 3, 2),
        (3, "idle", 0, 0, 0, 6, 3, 2),
    ]
    write_metrics_df = publish_write_metrics(pipeline.tables).where(
        "run = 'late' AND written_at IS NOT NULL"
    )
    assert rows(write_metrics_df.select("table_name", "num_output_rows")) == [
        ("bronze", 2),
        ("gold", 2),
        ("silver", 1),
    ]


def test_date_range_is_inclusive_and_prunes_month_partitions(
    spark, tmp_path, storage, patients
):
    timestamps = [
        SECONDS_PER_DAY - 1,
        SECONDS_PER_DAY,
        33 * SECONDS_PER_DAY - 1,
        33 * SECONDS_PER_DAY,
        90 * SECONDS_PER_DAY,
        None,
    ]
    pipeline = TrackerLayers(spark, storage, csv=SPLITTABLE_CSV)
    pipeline.store_patients(patients)
    pipeline.refresh(
        write_landing_file(
            tmp_path / "in",
            "1.json",
            *(make_reading(2, timestamp, 60) for timestamp in timestamps),
        )
    )
    averages_df = pipeline.daily_averages(SECOND, date(1970, 2, 2))
    assert rows(averages_df.select("reading_date")) == [(SECOND,), (date(1970, 2, 2),)]
    assert (len(averages_df.inputFiles()), pipeline.daily_averages().count()) == (2, 6)
    assert pipeline.daily_averages(SECOND, FIRST).isEmpty()


def test_continuous_pipeline_processes_new_files_and_resumes_after_restart(
    spark, tmp_path, storage
):
    patients_df = create_df(
        spark, [("1", "Ann"), ("x", "Cy")], "mrn string, name string"
    )
    database = make_unique_name("trackers")
    source = write_landing_file(
        tmp_path / "in",
        "1.json",
        make_reading(1, 5, 60),
        make_reading(1, 6, -1),
        "link lost",
    )

    def get_counts_and_averages():
        row_counts = [
            spark.table(f"{database}.{layer}").count() for layer in ("bronze", "silver")
        ]
        return *row_counts, rows(spark.table(f"{database}.gold"))

    pipeline = ContinuousPipeline(spark, storage, database)
    pipeline.start(source, patients_df, interval="100 milliseconds")
    try:
        pipeline.catch_up()
        assert get_counts_and_averages() == (3, 1, [(1, "Ann", FIRST, 60.0)])
        write_landing_file(tmp_path / "in", "2.json", make_reading(1, 7, 80))
        pipeline.catch_up()
        assert get_counts_and_averages() == (4, 2, [(1, "Ann", FIRST, 70.0)])
    finally:
        pipeline.stop()
    assert not spark.streams.active
    write_landing_file(tmp_path / "in", "3.json", make_reading("1", 0, 100))
    ContinuousPipeline(spark, storage, database).start(source, patients_df)
    assert get_counts_and_averages() == (5, 3, [(1, "Ann", FIRST, 80.0)])


def test_refresh_recovers_from_interruption_between_layers(
    spark, tmp_path, storage, patients, monkeypatch
):
    source = write_landing_file(tmp_path / "in", "1.json", make_reading(1, 5, 60))
    interrupted_pipeline = TrackerLayers(spark, storage)

    def interrupt_merge(*_args, **_kwargs):
        raise InterruptedError

    monkeypatch.setattr(interrupted_pipeline.gold, "merge", interrupt_merge)
    with pytest.raises(InterruptedError):
        interrupted_pipeline.refresh(source, patients)
    TrackerLayers(spark, storage).refresh(source, patients)
    assert rows(interrupted_pipeline.run_log()) == [(1, None, 1, 1, 1, 1, 1, 1)]


def test_reset_starts_empty_and_preserves_previous_data(
    spark, tmp_path, storage, patients
):
    source = write_landing_file(tmp_path / "in", "1.json", make_reading(1, 5, 60))
    old_pipeline = TrackerLayers(spark, storage)
    old_pipeline.refresh(source, patients)
    new_pipeline = TrackerLayers.reset(spark, storage)
    assert (new_pipeline.bronze.exists(), new_pipeline.run_log().count()) == (False, 0)
    TrackerLayers(spark, storage).refresh(source, patients)
    assert (
        rows(new_pipeline.daily_averages()) == rows(old_pipeline.daily_averages()) != []
    )


def test_readings_join_patients_regardless_of_arrival_order(spark, tmp_path, storage):
    source = tmp_path / "in"
    database = make_unique_name("trackers")
    batches = [
        ("readings/1.json", make_reading(1, 5, 60), make_reading(1, 5, -60)),
        ("patients/1.csv", "mrn,name", "1,Ann", "2,Bo"),
        ("readings/2.json", make_reading(2, 5, 70)),
    ]
    for batch in batches:
        TrackerLayers(spark, storage, database).refresh_from_two_feeds(
            write_landing_file(source, *batch)
        )
    assert [
        spark.table(f"{database}.{table_name}").count()
        for table_name in CATALOG_NAMES.values()
    ] == [3, 2, 2, 2]
    gold_df = spark.table(f"{database}.daily_patient_avg")
    assert rows(gold_df.select("name", "avg_heartrate")) == [
        ("Ann", 60.0),
        ("Bo", 70.0),
    ]
    history_df = TrackerLayers(spark, storage).silver.history()
    assert rows(history_df.selectExpr("sum(rule_failures['positive_heartrate'])")) == [
        (1,)
    ]


def test_sign_repair_inserts_each_timestamped_reading_once(
    spark, tmp_path, storage, patients
):
    lines = [
        make_reading(1, 5, 60),
        make_reading(1, 5.5, -61),
        make_reading(1, 6, -80),
        make_reading(1, None, -63),
        make_reading(1, 7, None),
    ]
    database = make_unique_name("trackers")
    source = write_landing_file(tmp_path / "in", "1.json", *lines)
    pipeline = TrackerLayers(spark, storage, database)
    pipeline.refresh(source, patients)
    assert TrackerLayers(spark, storage).repair_signs(patients).rows_inserted == 2
    enriched_df = spark.table(f"{database}.recordings_enriched")
    assert rows(enriched_df.select("repaired", "heartrate")) == [
        (False, 60.0),
        (True, 63.0),
        (True, 80.0),
    ]
    assert not pipeline.counts_agree()
    rerun_version = pipeline.repair_signs(patients).version_no
    assert rows(
        pipeline.silver.read_added(rerun_version - 1, rerun_version).select(
            "reading_time"
        )
    ) == [(None,)]
    pipeline.refresh(source, patients)
    assert rows(pipeline.daily_averages(FIRST).select("avg_heartrate")) == [(70.0,)]


def test_validated_load_resumes_from_failed_batch(spark, table):
    valid_batch = [make_reading(1, 1, 60)]
    invalid_batch = [make_reading(1, 1, 60), make_reading("unpaired", 1, 60)]
    for _ in range(2):
        with pytest.raises(RuleViolation, match="mrn_present"):
            load_validated_batches(
                create_numbered_lines_df(
                    spark, valid_batch, invalid_batch, valid_batch
                ),
                [0, 1, 2],
                Table(spark, table.location),
            )
        assert rows(table.read().select("batch_no")) == [(0,)]
    load_validated_batches(
        create_numbered_lines_df(spark, valid_batch, valid_batch, valid_batch),
        [0, 1, 2],
        table,
    )
    assert rows(table.read().select("batch_no")) == [(0,), (1,), (2,)]


def test_each_reading_is_routed_to_either_clean_or_quarantine_table(spark, tmp_path):
    clean_table = Table(spark, str(tmp_path / "clean"))
    quarantine_table = Table(spark, str(tmp_path / "quarantine"))
    write_result = quarantine_invalid_readings(
        create_numbered_lines_df(
            spark, [make_reading(1, 1, 60), "", make_reading(1, 1, 0), "{"]
        ),
        clean_table,
        quarantine_table,
    )
    assert rows(clean_table.read().select("line_no")) == [(0,)]
    assert rows(quarantine_table.read().select("line_no")) == [(2,), (3,)]
    assert write_result.rule_failures == {
        "mrn_present": 1,
        "positive_heartrate": 2,
        "time_present": 1,
    }


def test_column_completeness_tracks_schema_drift_per_file(tmp_path, table):
    for file_name, line in (("1.json", '{"A": 1}'), ("2.json", '{"a": null, "b": 2}')):
        ingest_files(
            write_landing_file(tmp_path / "in", file_name, line),
            "json",
            table,
            str(tmp_path / "progress"),
            fold_case=True,
        )
    expected = [
        ("1.json", "a", 1, 1),
        ("1.json", "b", 1, 0),
        ("2.json", "a", 1, 0),
        ("2.json", "b", 1, 1),
    ]
    assert rows(compute_column_completeness(table, "source_file")) == expected


def test_device_counts_resume_without_recounting(spark, tmp_path, storage):
    job = DeviceCounts(spark, storage)
    job.append_readings(
        write_landing_file(
            tmp_path / "in", "1.json", make_reading(1, 1, -5), "link lost"
        )
    )
    job.count()
    job.append_readings(
        write_landing_file(
            tmp_path / "in",
            "2.json",
            make_reading(1, 1, 60),
            make_reading(1, 1, 60, device_id=2),
        )
    )
    query = job.count(interval="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert rows(job.counts.read()) == to_sorted_rows([(1, 2), (2, 1), (None, 0)])


@pytest.mark.parametrize("catching_up", [False, True])
def test_window_closes_after_one_day_watermark_delay(
    spark, tmp_path, storage, catching_up
):
    job = WindowedAverages(spark, storage)
    first_batch = [
        make_reading(1, 0, 60),
        make_reading(1, 179.9, 80),
        make_reading(1, SECONDS_PER_DAY + 180, 1),
    ]
    job.refresh(
        write_landing_file(tmp_path / "in", "1.json", *first_batch),
        more_to_come=catching_up,
    )
    job.refresh(
        write_landing_file(
            tmp_path / "in",
            "2.json",
            make_reading(1, 179, 1),
            make_reading(1, 180, 90),
            make_reading(1, SECONDS_PER_DAY + 360, 1),
        )
    )
    expected = [
        (1, datetime(1970, 1, 1, 0, 3), 2, 70.0),
        (1, datetime(1970, 1, 1, 0, 6), 1, 90.0),
    ]
    assert rows(job.closed_periods()) == expected


@pytest.fixture
def bulky_patients(tmp_path) -> str:
    """Write a 4 MB patient CSV with random names that compress poorly."""
    lines = (f"{mrn},{Random(mrn).randbytes(1000).hex()}" for mrn in range(2000))
    return write_landing_file(tmp_path / "patients", "list.csv", "mrn,name", *lines)


def test_refresh_does_not_collect_patient_files_or_aggregates_to_driver(
    spark, tmp_path, storage, bulky_patients
):
    pipeline = TrackerLayers(spark, storage)
    with logged_events(spark, tmp_path / "log") as events:
        for heartrate in (60, 80):
            source = write_landing_file(
                tmp_path / "in",
                f"{heartrate}.json",
                *(make_reading(mrn, 5, heartrate) for mrn in range(2000)),
            )
            pipeline.refresh(source, bulky_patients)
    assert rows(pipeline.daily_averages().drop("name")) == to_sorted_rows(
        (mrn, FIRST, 70.0) for mrn in range(2000)
    )
    assert sum(task["Result Size"] for task in read_task_metrics(events)) < 2_000_000


def test_refresh_does_not_collect_stored_patients_to_driver(
    spark, tmp_path, storage, bulky_patients
):
    pipeline = TrackerLayers(spark, storage)
    pipeline.store_patients(bulky_patients, "1")
    with logged_events(spark, tmp_path / "log") as events:
        pipeline.refresh(
            write_landing_file(
                tmp_path / "in",
                "1.json",
                make_reading(1, 5, 60),
                make_reading(1, 6, 70),
            ),
            label="1",
        )
    write_metrics_df = publish_write_metrics(pipeline.tables).select(
        "table_name", "num_output_rows"
    )
    assert rows(write_metrics_df) == [
        ("bronze", 2),
        ("gold", 1),
        ("patients", 2000),
        ("silver", 2),
    ]
    assert sum(task["Result Size"] for task in read_task_metrics(events)) < 2_000_000


def test_refresh_does_not_collect_rows_with_high_aqe_broadcast_threshold(
    spark, tmp_path, storage, bulky_patients
):
    pipeline = TrackerLayers(spark, storage)
    pipeline.store_patients(bulky_patients, "1")
    # Generate enough distinct readings that neither side of the join is trivially small.
    lines = (make_reading(mrn, 5, 60 + Random(mrn).random()) for mrn in range(60_000))
    source = write_landing_file(tmp_path / "in", "1.json", *lines)
    high_threshold_conf = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB"}
    with session_settings(spark, high_threshold_conf), logged_events(
        spark, tmp_path / "log"
    ) as events:
        pipeline.refresh(source, label="1")
    write_metrics_df = publish_write_metrics(pipeline.tables).select(
        "table_name", "num_output_rows"
    )
    assert rows(write_metrics_df) == [
        ("bronze", 60_000),
        ("gold", 2000),
        ("patients", 2000),
        ("silver", 2000),
    ]
    assert max(task["Result Size"] for task in read_task_metrics(events)) < 100_000
