"""Tests for stored tables, the event store and the shared checkpoint directory."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from readtrail.events.copies import colocate_duplicates
from readtrail.plans.landing import LandingZone, ingest_export_lines
from readtrail.quality.repairs import deduplicate_events, without_copies
from readtrail.sources import files
from readtrail.sources.export_lines import validate_lines
from readtrail.sources.shards import EventStore
from readtrail.sources.stored import BatchLog, StoredTable
from readtrail.sources.tables import ShardRange, read_events, read_table
from readtrail.sources.workspace import materialise, release, get_checkpoint_root
from tests.support.compare import assert_same_rows, run_sql_definition, to_tuples
from tests.support.failures import stopped_before_marking
from tests.support.tables import (
    PADDING_BYTES,
    as_json,
    make_padding_params,
    entry,
    event,
    export_lines,
    make_df,
    reexport,
    write_rows,
)

COUNTS_SCHEMA = "key string, n long, part long"


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*.parquet"))


def users_by_shard(store: EventStore) -> list[tuple]:
    return sorted(to_tuples(store.read().select("shard_date", "user_pseudo_id")))


def test_store_round_trips_events(spark, messy_site, tmp_path):
    events_df = read_events(spark, messy_site)
    store = EventStore(spark, str(tmp_path))
    store.land(events_df)
    assert store.read().schema == events_df.schema
    assert sorted(map(repr, to_tuples(store.read()))) == sorted(
        map(repr, to_tuples(events_df))
    )


def test_landing_overwrites_only_affected_partitions(spark, site, tmp_path):
    store = EventStore(spark, str(tmp_path))
    store.land(read_events(spark, site([event(day="20210101"), event(day="20210102")])))
    unaffected_files = list_data_files(tmp_path / "shard_date=20210101")
    store.land(read_events(spark, site([event(user="new", day="20210102")])))
    assert users_by_shard(store) == [("20210101", "u"), ("20210102", "new")]
    assert list_data_files(tmp_path / "shard_date=20210101") == unaffected_files


def test_range_read_skips_shards_outside_range(spark, site, tmp_path):
    store = EventStore(spark, str(tmp_path))
    store.land(read_events(spark, site([event(day="20210101"), event(day="20210102")])))
    for file in list_data_files(tmp_path / "shard_date=20210101"):
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not Parquet")
    assert len(store.read(ShardRange.parse("20210102")).collect()) == 1


def test_mixed_format_daily_exports_are_read_as_one_dataframe(spark, site, tmp_path):
    day_df = (
        read_events(spark, site([event(ms=5)]))
        .drop("shard_date")
        .selectExpr("*", "1 AS unknown")
    )
    day_df.write.parquet(str(tmp_path / "events_20210101"))
    day_df.write.orc(str(tmp_path / "events_20210102.orc"))
    day_df.write.parquet(str(tmp_path / "events_intraday_20210103"))
    (tmp_path / "events_20210103.json.gz").write_bytes(
        gzip.compress(as_json(event(ms=5)).encode())
    )
    # Deliberately malformed export, so that reading this day fails.
    (tmp_path / "events_20210104.json").write_text("{")

    events_df = read_events(spark, str(tmp_path), ShardRange("20210101", "20210103"))
    expected_dir = site([event(ms=5, shard_date=f"2021010{day}") for day in (1, 2, 3)])
    assert_same_rows(events_df, read_events(spark, expected_dir))
    assert read_events(spark, str(tmp_path), ShardRange.parse("20200101")).isEmpty()
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_events(spark, str(tmp_path)).collect()


def test_read_events_raises_when_directory_has_no_event_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_events(spark, str(tmp_path))


def test_late_arriving_older_reexport_is_ignored(spark, site, tmp_path):
    store = EventStore(spark, str(tmp_path))
    for user, hour in (("first", 1), ("newest", 3), ("delayed", 2)):
        data_dir = site(
            reexported_events=reexport([event(user=user, day="20210101")], hour)
        )
        store.apply_reexports(read_table(spark, data_dir, "reexported_events"))
    assert users_by_shard(store) == [("20210101", "newest")]


def test_validation_assigns_first_matching_status(spark, site):
    valid_line = as_json(event())
    duplicate_params = [entry("ga_session_id", 1)]
    # Synthetic lines covering every known type of corruption.
    lines_by_status = {
        "malformed": [
            *(
                "",
                "null",
                "17",
                '"text"',
                "retrying",
                valid_line[:-1],
                f"[{valid_line}]",
            ),
            valid_line.replace('"', "'"),
            *(
                valid_line + suffix
                for suffix in (
                    " x",
                    valid_line,
                    f",{valid_line}",
                    "]}",
                    ",{}]}",
                    "}",
                    ",",
                )
            ),
            valid_line + ',{"_end_of_line":true}]} junk',
            '{}],"_items":[' + valid_line,
            as_json(event(event_timestamp="1", event_date="bad")),
            as_json(event(geo="")),
            as_json(event(event_params="(dropped)")),
            as_json(event(params=["text"])),
            as_json(event(params=[entry("k", "NaN", "double_value")])),
        ],
        "bad_date": [
            "{}",
            as_json(event(event_date="20210230", params=duplicate_params)),
        ],
        "repeated_key": [as_json(event(params=duplicate_params))],
        "accepted": [
            f" {valid_line}\r\n",
            as_json(event(_end_of_line="text")),
            as_json(event(consent={"given": [1]}, _unreadable="x", event_params=None)),
            as_json(event(params=[entry("tag", "a"), entry("tag", "b"), None])),
            as_json(event(params=[entry("hours", 2, "float_value")])),
        ],
    }
    cases = [
        (line, status) for status, lines in lines_by_status.items() for line in lines
    ]
    data_dir = site(export_lines=export_lines(line for line, _ in cases))
    validated_rows = (
        validate_lines(read_table(spark, data_dir, "export_lines"))
        .orderBy("line_id")
        .collect()
    )
    assert [
        (line, row.status) for (line, _), row in zip(cases, validated_rows)
    ] == cases


def test_redelivery_replaces_quarantine_and_invalid_lines_delete_no_events(
    spark, site, tmp_path
):
    zone = LandingZone(spark, str(tmp_path))

    def ingest_lines(*lines: str) -> tuple[list, list]:
        zone.ingest(
            read_table(spark, site(export_lines=export_lines(lines)), "export_lines")
        )
        rejected_rows = to_tuples(zone.quarantine.read().select("raw_line", "status"))
        return [user for _, user in users_by_shard(zone.store)], rejected_rows

    assert ingest_lines(as_json(event(user="a")), "{") == (["a"], [("{", "malformed")])
    assert ingest_lines("{}") == (["a"], [("{}", "bad_date")])
    assert ingest_lines(as_json(event(user="b"))) == (["b"], [])


def test_fully_rejected_redelivery_reports_only_its_own_lines(spark, site, tmp_path):
    for lines in ([as_json(event())] * 2, ["{"]):
        result_df = ingest_export_lines(
            spark, site(export_lines=export_lines(lines)), str(tmp_path)
        )
    assert to_tuples(result_df.select("line_id", "status")) == [(1, "malformed")]


def test_deduplication_counts_heavily_skewed_duplicates(spark, site):
    skewed_events = [event(shard_date="20210116")] * 1500 + [
        event(),
        event(ms=1),
        event(ms=1),
    ]
    deduped_df = deduplicate_events(spark, site([*skewed_events, *[event(at=5)] * 3]))
    assert_same_rows(
        deduped_df.select("shard_date", "copies"),
        [("20210115", n) for n in (1501, 2, 3)],
    )


def test_deduplication_writes_large_input_as_small_sorted_files(spark, tmp_path):
    spark_session = spark.newSession()
    # Make Spark pack each input partition fully, as it does when there is enough data for all cores.
    spark_session.conf.set("spark.sql.files.minPartitionNum", "1")
    max_partition_bytes = spark_session.conf.get("spark.sql.files.maxPartitionBytes")
    event_names = ("scroll", "click", "page_view")
    events = [
        event(event_names[n % 3], at=n, params=make_padding_params(n))
        for n in range(6000)
    ]
    for part in range(8):
        write_rows(
            tmp_path / f"web_events.parquet/{part}.parquet",
            "web_events",
            events[part::8],
        )

    deduplicate_events(spark_session, str(tmp_path), str(tmp_path))

    output_files = list_data_files(tmp_path / "clean_events")
    names_per_file = [
        pq.ParquetFile(file).read(["event_name"])[0].to_pylist()
        for file in output_files
    ]
    assert sum(map(len, names_per_file)) == len(events)
    assert max(map(len, names_per_file)) * PADDING_BYTES < 8 * 1024**2
    assert all(names == sorted(names) for names in names_per_file)
    assert (
        spark_session.conf.get("spark.sql.files.maxPartitionBytes")
        == max_partition_bytes
    )


def test_duplicates_from_one_day_are_spread_across_partitions(spark, site, monkeypatch):
    monkeypatch.setattr("readtrail.events.copies.EVENTS_PER_TASK", 50, raising=False)
    events_df = read_events(spark, site([event(at=n) for n in range(2000)] * 2))
    partition_ids_df = colocate_duplicates(events_df).selectExpr(
        "spark_partition_id() AS task"
    )
    assert (
        max(size for _, size in partition_ids_df.groupBy("task").count().collect())
        < 700
    )


@pytest.mark.parametrize("log", ["messy_site", "empty_site"])
def test_deduplication_with_small_partitions_matches_sql_definition(
    spark, request, monkeypatch, log
):
    monkeypatch.setattr("readtrail.events.copies.EVENTS_PER_TASK", 300)
    spark_session = spark.newSession()
    data_dir = request.getfixturevalue(log)
    spark_session.conf.set("spark.sql.shuffle.partitions", "1")
    expected = run_sql_definition(data_dir, "deduplicate_events")
    assert_same_rows(deduplicate_events(spark_session, data_dir), expected)


def test_release_deletes_only_intermediate_tables(spark, site):
    events_df = read_events(spark, site([event()]))
    intermediate_df = materialise(spark.range(3))
    file, *_ = intermediate_df.inputFiles()
    release(events_df, intermediate_df)
    assert events_df.count() == 1 and not files.exists(spark, file)


def test_deduplication_is_idempotent(spark, messy_site, tmp_path):
    deduped_count = deduplicate_events(spark, messy_site, str(tmp_path)).count()
    deduped_df = EventStore(spark, str(tmp_path / "clean_events")).read()
    assert (
        without_copies(deduped_df).count()
        == deduped_count
        < read_events(spark, messy_site).count()
    )


@pytest.mark.parametrize("moment", ["done/0", "staged/1", "done/1"])
def test_merge_applies_batch_exactly_once_after_interruption(spark, tmp_path, moment):
    table = StoredTable(spark, str(tmp_path / "counts"), COUNTS_SCHEMA, ["part"])

    def merge_batches() -> None:
        for batch_id, rows in enumerate(([("a", 1, 0), ("b", 1, 1)], [("b", 10, 1)])):
            batch_df = make_df(spark, rows, COUNTS_SCHEMA)
            table.merge(
                batch_id,
                lambda df, new_df=batch_df: df.union(new_df),
                {row[2] for row in rows},
            )

    with stopped_before_marking(moment):
        merge_batches()
    merge_batches()
    merge_batches()
    assert_same_rows(table.read(), [("a", 1, 0), ("b", 1, 1), ("b", 10, 1)])


def test_merge_can_empty_a_partition(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "counts"), COUNTS_SCHEMA, ["part"])
    table.upsert(0, make_df(spark, [("a", 1, 0), ("b", 1, 1)], COUNTS_SCHEMA), ["key"])
    table.merge(1, lambda df: df.selectExpr("key", "n", "2L AS part"), {1, 2})
    assert_same_rows(table.read(), [("a", 1, 0), ("b", 1, 2)])


def test_rewrite_completes_interrupted_rewrite_first(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "number"), "id long")
    table.rewrite(lambda _: spark.range(1))
    with stopped_before_marking("done/1"):
        table.rewrite(lambda df: df.selectExpr("id + 1 AS id"))
    table.rewrite(lambda df: df.selectExpr("id + 10 AS id"))
    assert to_tuples(table.read()) == [(11,)]


def test_batch_append_is_idempotent(spark, tmp_path):
    batch_df = make_df(spark, [("a", 1, 0)], COUNTS_SCHEMA)
    batch_log = BatchLog(spark, str(tmp_path), batch_df.schema, "part")
    for batch_id in (0, 1, 1):
        batch_log.append(batch_id, batch_df)
    assert_same_rows(batch_log.read(), [("a", 1, 0, 0), ("a", 1, 0, 1)])


def test_intermediate_tables_are_written_under_checkpoint_root(spark):
    root = get_checkpoint_root(spark).removeprefix("file:")
    assert all(root in file for file in materialise(spark.range(3)).inputFiles())


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf=conf))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
