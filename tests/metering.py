"""Capture Spark task input and shuffle metrics for a block of code, using a dedicated event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    stage: int
    rows_scanned: int
    rows_received: int
    rows_sent: int


@contextmanager
def metered(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Yield a list that is filled with task metrics on exit. The event log is written to ``folder``, which must not exist."""
    folder.mkdir()
    jvm, sc, tasks = spark._jvm, spark._jsc.sc(), []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "block", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "block").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            input_records = metrics["Input Metrics"]["Records Read"]
            shuffle_read_records = metrics["Shuffle Read Metrics"]["Total Records Read"]
            shuffle_write_records = metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            tasks.append(
                Task(
                    event["Stage ID"],
                    input_records,
                    shuffle_read_records,
                    shuffle_write_records,
                )
            )
