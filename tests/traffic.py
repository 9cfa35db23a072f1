"""Helpers for collecting Spark shuffle write metrics."""

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def measure_shuffle_rows(spark: SparkSession, action: Callable[[], Any]) -> list[int]:
    """Run `action` and return the number of shuffle rows written by each stage."""
    return [
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    ]


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], Any]) -> list[int]:
    """Run `action` and return the number of shuffle bytes written by each stage."""
    return [
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    ]


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], Any]) -> list:
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
