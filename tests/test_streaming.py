"""Test that streaming results do not depend on batch boundaries, arrival order or failures."""

import os
from pathlib import Path
from shutil import copytree

import pyarrow.parquet as pq
import pytest

from readtrail.catalog import jobs
from readtrail.functions.dates import DAY_US, HOUR_US, MINUTE_US
from readtrail.plans.profiles import merge_user_profiles
from readtrail.quality.repairs import deduplicate_events
from readtrail.sources.stored import StoredTable
from readtrail.streaming.ingest import stream_deduplicate_events, stream_ingest_lines
from readtrail.streaming.sessions import stream_inactivity_sessions
from readtrail.streaming.windows import stream_active_users
from tests.support.compare import assert_same_rows, run_sql_definition, to_tuples
from tests.support.failures import stopped_after
from tests.support.tables import (
    PADDING_BYTES,
    DAY,
    make_padding_params,
    event,
    write_rows,
)
from tests.support.task_sizes import measure_shuffle_bytes

WEDNESDAY, THURSDAY = "20210113", "20210114"


class StreamSourceFolder:
    """A streaming source directory that appends one Parquet file at a time to a table."""

    def __init__(self, folder: Path, table: str = "web_events") -> None:
        self._table, self._files = table, 0
        self._folder = folder / "data"
        self.data_dir = str(self._folder)
        self.output_dir = str(folder / "output")

    def deliver(self, rows: list[dict], table: str | None = None) -> Path:
        table, self._files = table or self._table, self._files + 1
        staging_path = self._folder / f"{table}.parquet" / "_incoming"
        write_rows(staging_path, table, rows)
        return staging_path.rename(staging_path.with_name(f"{self._files}.parquet"))


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


@pytest.mark.parametrize(
    "name", [name for name in jobs() if name.startswith("stream_")]
)
def test_stream_handles_out_of_order_data_and_failed_batch(
    spark, messy_site, tmp_path, name
):
    job = jobs()[name]
    table = "export_lines" if job is stream_ingest_lines else "web_events"
    source = StreamSourceFolder(tmp_path, table)
    rows = read_stored_rows(messy_site, table)
    source.deliver(read_stored_rows(messy_site, "content_taxonomy"), "content_taxonomy")

    source.deliver(rows[0::3])
    job(spark, source.data_dir, source.output_dir)
    source.deliver(rows[1::3])
    with stopped_after(StoredTable, "_write"):
        job(spark, source.data_dir, source.output_dir)
    source.deliver(rows[2::3])
    result = job(spark, source.data_dir, source.output_dir)

    is_approximate = job is stream_active_users
    expected = (
        job(spark, messy_site)
        if is_approximate
        else run_sql_definition(messy_site, name)
    )
    assert_same_rows(result, expected)


def test_single_file_is_ingested_exactly_once_in_multiple_batches(
    spark, messy_site, tmp_path
):
    first_result = to_tuples(stream_ingest_lines(spark, messy_site, str(tmp_path)))
    assert len(list(tmp_path.glob("line_ingest/checkpoint/commits/[0-9]"))) == 3
    assert_same_rows(
        stream_ingest_lines(spark, messy_site, str(tmp_path)), first_result
    )


@pytest.mark.parametrize("job", [stream_deduplicate_events, deduplicate_events])
def test_only_candidate_duplicates_are_shuffled(spark, event_log_dir, tmp_path, job):
    source, results = StreamSourceFolder(tmp_path), []
    events = [event(at=n, params=make_padding_params(n)) for n in range(600)]
    duplicates = [{**row, "shard_date": "20210116"} for row in events[:5]]
    near_duplicates = [
        event(at=n, params=make_padding_params(1000 + n)) for n in (1, 400)
    ]

    def run_job() -> None:
        results.append(job(spark, source.data_dir, source.output_dir).collect())

    for batch in (
        events[:300] + events[:3],
        events[300:] + duplicates + near_duplicates,
    ):
        source.deliver(batch)
        assert (
            0
            < measure_shuffle_bytes(spark, event_log_dir, run_job)
            < 50 * PADDING_BYTES
        )
    if job is deduplicate_events:
        assert (
            sorted(row.copies for row in results[-1]) == [1] * 597 + [2] * 2 + [3] * 3
        )
    else:
        assert results == [[(DAY, "page_view", count, None)] for count in (300, 602)]


@pytest.mark.parametrize("job", [stream_deduplicate_events, deduplicate_events])
def test_saturated_duplicate_prefilter_drops_no_events(
    spark, messy_site, monkeypatch, job
):
    monkeypatch.setattr("readtrail.sources.stored.SMALL_FILE_ROWS", 0)
    monkeypatch.setattr("readtrail.events.copies.SIEVE_WORDS", 8)
    assert_same_rows(
        job(spark, messy_site), run_sql_definition(messy_site, job.__name__)
    )


@pytest.mark.parametrize("days", [[DAY], [WEDNESDAY, THURSDAY, DAY]])
def test_batch_does_not_shuffle_stored_events_for_same_days(
    spark, event_log_dir, tmp_path, days
):
    source, results = StreamSourceFolder(tmp_path), []
    history = [
        event(user=f"u{n // 20}" if n % 5 else "busy", day=day, at=n * DAY_US // 8000)
        for day in days
        for n in range(8000)
    ]

    def run_job() -> None:
        results.append(
            stream_deduplicate_events(spark, source.data_dir, source.output_dir)
        )

    source.deliver(history)
    run_job()
    source.deliver(
        [event(user="busy", day=day, at=at) for day in days for at in (0, 1)]
    )
    # Shuffling the stored events would cost at least eight bytes each.
    assert measure_shuffle_bytes(spark, event_log_dir, run_job) < len(history)
    assert_same_rows(results[-1], [(day, "page_view", 8001, None) for day in days])


@pytest.mark.parametrize("small_file_rows", [0, 10_000])
def test_deduplicates_edge_cases_across_batches(
    spark, tmp_path, monkeypatch, small_file_rows
):
    monkeypatch.setattr("readtrail.sources.stored.SMALL_FILE_ROWS", small_file_rows)
    timestamps = (None, -(2**62), -1, 0, HOUR_US - 1, HOUR_US, 2**62)
    edge_cases = [
        *(
            event(user=user, event_timestamp=ts)
            for user in ("u", "", None)
            for ts in timestamps
        ),
        *(
            event(None, None, event_timestamp=None, event_date=day)
            for day in (None, "", DAY)
        ),
        *(event(event_params=params) for params in (None, [], [None])),
    ]
    source = StreamSourceFolder(tmp_path)

    def ingest_and_count(batch: list[dict]) -> int:
        source.deliver(batch)
        summary_df = stream_deduplicate_events(
            spark, source.data_dir, source.output_dir
        )
        return sum(row.events for row in summary_df.collect())

    assert (
        ingest_and_count(edge_cases[::2])
        == ingest_and_count([])
        == len(edge_cases[::2])
    )
    assert ingest_and_count(
        [{**row, "shard_date": "20210116"} for row in edge_cases] * 2
    ) == len(edge_cases)


def test_late_event_merges_sessions_across_batches(spark, tmp_path):
    source = StreamSourceFolder(tmp_path)

    def ingest_and_get_session_sizes(*minutes: int) -> list[int]:
        source.deliver(
            [event(day=THURSDAY, at=minute * MINUTE_US) for minute in minutes]
        )
        sessions_df = stream_inactivity_sessions(
            spark, source.data_dir, source.output_dir
        )
        return [row.events for row in sessions_df.orderBy("start_us").collect()]

    assert ingest_and_get_session_sizes(-80, -50, -20, 40) == [3, 1]
    assert ingest_and_get_session_sizes(10) == [5]
    assert ingest_and_get_session_sizes(-110, -141) == [1, 6]
    assert ingest_and_get_session_sizes() == [1, 6]


@pytest.fixture(scope="module")
def crowd(tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("crowd") / "first.parquet"
    events = (
        event("add_to_cart", f"u{n}", n, at=n * 997, url="/cme/a")
        for n in range(100_000)
    )
    write_rows(path, "web_events", events)
    return path


@pytest.mark.parametrize(
    "job",
    [
        stream_inactivity_sessions,
        merge_user_profiles,
    ],
)
def test_small_batch_has_low_write_amplification(spark, crowd, tmp_path, job):
    source = StreamSourceFolder(tmp_path)

    def run_and_get_file_sizes() -> dict[Path, int]:
        assert job(spark, source.data_dir, source.output_dir).count() == 100_000
        return {
            path: path.stat().st_size
            for path in Path(source.output_dir).rglob("*.parquet")
        }

    copytree(crowd.parent, f"{source.data_dir}/web_events.parquet")
    sizes_before = run_and_get_file_sizes()
    late_fields = {"at": 9 * MINUTE_US, "url": "/cme/a", "shard_date": "20210116"}
    source.deliver(
        [event("purchase", f"u{n}", n, **late_fields) for n in range(0, 100_000, 1000)]
    )
    bytes_written = sum(
        size
        for path, size in run_and_get_file_sizes().items()
        if path not in sizes_before
    )
    assert 0 < bytes_written < sum(sizes_before.values()) / 25
