"""Tests for the command-line interface and the job catalog."""

from datetime import date
from pathlib import Path

import pytest

from readtrail.catalog import jobs
from readtrail.cli import build_parser, main
from tests.support.compare import to_tuples
from tests.support.tables import event


def test_passes_options_to_job_and_saves_result(spark, site, tmp_path):
    data_dir = site([event(day="20240101", ms=600), event(day="20240102")])
    output_path = str(tmp_path / "result")
    main(
        [
            "sessions_daily",
            data_dir,
            "--shards=20240101",
            "--engaged-ms=500",
            "--save",
            output_path,
        ]
    )
    assert [row[:3] for row in to_tuples(spark.read.parquet(output_path))] == [
        (date(2024, 1, 1), 1, 1)
    ]


def test_saves_result_as_csv(spark, empty_site, tmp_path):
    main(
        [
            "funnel_steps",
            empty_site,
            "--save",
            str(tmp_path / "steps"),
            "--format",
            "csv",
        ]
    )
    (csv_path,) = tmp_path.glob("steps/*.csv")
    assert csv_path.read_text().splitlines()[:2] == [
        "stage_order,funnel_stage,sessions",
        "1,Stage 1: Content view,0",
    ]


def test_prints_result_by_default(spark, empty_site, capsys):
    main(["event_funnel", empty_site])
    assert "Stage 3: CME module complete" in capsys.readouterr().out


def test_parses_date_and_list_options():
    argv = [
        "approx_reach_by_range",
        "data",
        "--as-of",
        "2024-05-06",
        "--range-days",
        "1",
        "2",
    ]
    options = build_parser().parse_args(argv)
    assert (options.as_of, options.range_days) == (date(2024, 5, 6), [1, 2])


@pytest.mark.parametrize("job", jobs())
def test_every_job_has_help_and_readme_entry(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert "data_dir" in capsys.readouterr().out
    assert f"`{job}`" in (Path(__file__).parents[1] / "README.md").read_text(
        encoding="utf-8"
    )
