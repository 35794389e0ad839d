"""Helpers to run an isolated Spark session and read per-task row counts from its event log."""

import json
import subprocess
import sys
from collections import defaultdict
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from chargelens.session import build_session

SHUFFLE_RECORDS_METRIC = ("Shuffle Read Metrics", "Total Records Read")
INPUT_RECORDS_METRIC = ("Input Metrics", "Records Read")


def run_module(module: str, *args: str) -> None:
    command = [sys.executable, "-m", module, *args]
    subprocess.run(command, cwd=Path(__file__).parent.parent, check=True, timeout=900)


def create_session_with_event_log(
    base_dir: str, conf: Mapping[str, str]
) -> SparkSession:
    Path(base_dir, "events").mkdir()
    default_conf = {
        "spark.ui.showConsoleProgress": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.dir": f"{base_dir}/events",
        "spark.checkpoint.dir": f"{base_dir}/shared",
        "spark.sql.warehouse.dir": f"{base_dir}/catalog",
    }
    spark = build_session("local[8]", default_conf | conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def label_jobs(spark: SparkSession, label: str | None) -> None:
    spark.sparkContext.setLocalProperty("label", label)


def read_task_metrics(
    base_dir: Path, metric: tuple[str, str]
) -> dict[str, list[list[int]]]:
    """Return the per-task values of `metric`, grouped by job label and stage."""
    label_by_stage = {}
    stages = defaultdict(lambda: defaultdict(list))
    (log_path,) = (base_dir / "events").glob("local-*")
    for event in map(json.loads, log_path.open()):
        if event["Event"] == "SparkListenerStageSubmitted":
            label_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "label"
            )
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            row_count = event["Task Metrics"][metric[0]][metric[1]]
            stages[label_by_stage[event["Stage ID"]]][event["Stage ID"]].append(
                row_count
            )
    return {label: list(tasks.values()) for label, tasks in stages.items()}
