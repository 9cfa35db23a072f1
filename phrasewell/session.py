"""SparkSession creation, and the configuration this library requires on any session."""

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.phrasewell.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_SPLIT_SKEWED_JOINS = "spark.sql.adaptive.forceOptimizeSkewedJoin"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterations and micro-batches repeat the same plans; these let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("phrasewell")
        .config(map=merged_settings)
        .getOrCreate()
    )


def prepare(spark: SparkSession) -> None:
    """Configure the checkpoint directory, skew join optimization and worker PYTHONPATH.

    By default Spark skips skew join optimization when it would add a shuffle. Terms and queries
    are skewed enough to justify that shuffle. Explicit settings are not overridden.
    """
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_checkpoint_root(spark))
    if spark.conf.get(_SPLIT_SKEWED_JOINS, None) is None:
        spark.conf.set(_SPLIT_SKEWED_JOINS, "true")
    _add_package_to_worker_path(spark)


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Append this package's location on the driver to the Python workers' PYTHONPATH."""
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    paths.append(str(Path(__file__).resolve().parents[1]))
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _get_checkpoint_root(spark: SparkSession) -> str:
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        return configured_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.mkdtemp(prefix="phrasewell-")
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def new_shared_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path on the storage shared by all executors."""
    prepare(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/{prefix}-{uuid.uuid4().hex}"


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold, in bytes, applied to a table's measured size."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))
