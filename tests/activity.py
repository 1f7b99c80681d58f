"""Collect execution metrics for a block of test code from the Spark event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


def event_log_settings(log_dir: Path) -> dict[str, str]:
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }


@dataclass
class SparkMetrics:
    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    most_rows_to_a_task: int = 0
    bytes_collected: int = 0
    shuffle_bytes_by_stage: Counter[int] = field(default_factory=Counter)
    operators: set[str] = field(default_factory=set)

    def add(self, event: dict) -> None:
        if metrics := event.get("Task Metrics"):
            self.rows_read += metrics["Input Metrics"]["Records Read"]
            self.rows_written += metrics["Output Metrics"]["Records Written"]
            self.rows_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            shuffle_rows_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            self.most_rows_to_a_task = max(self.most_rows_to_a_task, shuffle_rows_read)
            self.bytes_collected += metrics["Result Size"]
            for metric in event["Task Info"]["Accumulables"]:
                if metric.get("Name") == "data size":
                    self.shuffle_bytes_by_stage[event["Stage ID"]] += int(
                        metric["Update"]
                    )
        nodes = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        for node in nodes:
            nodes += node["children"]
            child_plans = " ".join(child["simpleString"] for child in node["children"])
            # Ignore global aggregations, which shuffle only one partial aggregate row per task.
            is_single_partition = (
                "SinglePartition" in node["simpleString"]
                and "partial_" not in child_plans
            )
            self.operators.add(
                "SinglePartition" if is_single_partition else node["nodeName"]
            )


@contextmanager
def watched(spark: SparkSession) -> Iterator[SparkMetrics]:
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty(60_000)
    start_offset = log_path.stat().st_size
    metrics = SparkMetrics()
    yield metrics
    # The event log is buffered, so run a job with a long description to flush earlier events.
    spark.sparkContext.setJobDescription("." * 200_000)
    spark.sql("SELECT explode(array(1))").collect()
    spark.sparkContext.setJobDescription(None)
    listener_bus.waitUntilEmpty(60_000)
    with log_path.open("rb") as events:
        events.seek(start_offset)
        for line in events:
            is_relevant = b'TaskEnd"' in line[:99] or b'SQLExecutionStart"' in line[:99]
            if is_relevant and line.startswith(b'{"Event"') and line.endswith(b"\n"):
                metrics.add(json.loads(line))
