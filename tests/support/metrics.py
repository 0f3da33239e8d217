"""Capture Spark scan and shuffle metrics for a block of code."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_ROW_METRICS = ("number of output rows", "shuffle records written")


class PlanNodeMetrics(NamedTuple):
    """The description and output row count of an executed scan or shuffle node."""

    description: str
    rows: int


@contextmanager
def steps_run(spark: SparkSession) -> Iterator[list[PlanNodeMetrics]]:
    """Yield a list that is populated with Spark's scan and shuffle metrics when the block exits."""
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_java(status_store.executionsList())
        }

    node_metrics = []
    previous_ids = get_execution_ids()
    yield node_metrics
    for execution_id in get_execution_ids() - previous_ids:
        entries = status_store.executionMetrics(execution_id).mkString("\0").split("\0")
        metric_values = dict(entry.split(" -> ") for entry in entries if entry)
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if re.match("Scan parquet|Exchange", node.name()):
                for metric in as_java(node.metrics()):
                    row_count = metric_values.get(str(metric.accumulatorId()))
                    if row_count and metric.name() in _ROW_METRICS:
                        node_metrics.append(
                            PlanNodeMetrics(
                                node.desc(), int(row_count.replace(",", ""))
                            )
                        )
