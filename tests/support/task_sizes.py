"""Helpers for reading task shuffle metrics from the Spark event log."""

import json
import re
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

_PLAN_EVENTS = (
    "SparkListenerSQLExecutionStart",
    "SparkListenerSQLAdaptiveExecutionUpdate",
)


def event_log_settings(log_dir: Path) -> dict[str, str]:
    """Return Spark configs for a single uncompressed event log without the large query plans."""
    excluded_events = [
        f"org.apache.spark.sql.execution.ui.{name}" for name in _PLAN_EVENTS
    ]
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            [*excluded_events, "SparkListenerJobStart"]
        ),
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
    }


def read_task_sizes(
    spark: SparkSession, log_dir: Path, property_key: str
) -> dict[str, list[list[int]]]:
    """Return the shuffle records read by each task of each stage.

    Stages are grouped by their value of the local property ``property_key``.
    """
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    stages_by_property = defaultdict(list)
    task_sizes_by_stage = {}
    with next(log_dir.glob("local-*")).open(encoding="utf-8") as log_file:
        for event in map(json.loads, log_file):
            if (
                event["Event"] == "SparkListenerStageSubmitted"
                and property_key in event["Properties"]
            ):
                task_sizes = task_sizes_by_stage[event["Stage Info"]["Stage ID"]] = []
                stages_by_property[event["Properties"][property_key]].append(task_sizes)
            elif (
                event["Event"] == "SparkListenerTaskEnd"
                and event["Stage ID"] in task_sizes_by_stage
            ):
                shuffle_metrics = event.get("Task Metrics", {}).get(
                    "Shuffle Read Metrics", {}
                )
                task_sizes_by_stage[event["Stage ID"]].append(
                    shuffle_metrics.get("Total Records Read", 0)
                )
    return stages_by_property


def measure_shuffle_bytes(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the total shuffle bytes written by its tasks."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    log_path = next(log_dir.glob("local-*"))
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    action()
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        return sum(
            map(int, re.findall(rb'"Shuffle Bytes Written":(\d+)', log_file.read()))
        )
