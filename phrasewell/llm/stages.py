"""Cache stage outputs, keyed by their inputs, so that a run can be resumed safely."""

import hashlib
import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewell.sources.filesystem import Folder, literal_path


def get_table_version(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return a table's path and a metadata fingerprint that changes when any of its files does."""
    files = spark.read.format("binaryFile").load(
        literal_path(path), recursiveFileLookup=True
    )
    listing_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias(
        "listing"
    )
    file_stats = files.agg(
        F.count("*").alias("n_files"), F.sum("length").alias("n_bytes"), listing_hash
    )
    return {"path": Folder(spark, path).path, **file_stats.first().asDict()}


def get_or_create_stage_table(
    folder: Folder, config: dict[str, Any], build_df: Callable[[], DataFrame]
) -> str:
    """Return the path of a completed table for ``config``, writing it first if none exists.

    Each attempt writes to a new subfolder prefixed with the config hash and saves the config in a
    JSON sidecar file. Nothing is overwritten; incomplete tables and those for other configs are
    ignored.
    """
    config_json = json.dumps(config, indent=2, sort_keys=True)
    config_hash = hashlib.sha256(config_json.encode()).hexdigest()[:20]
    name = next(
        (name for name in folder.finished_tables() if name.startswith(config_hash)),
        None,
    )
    if name is None:
        name = f"{config_hash}-{uuid.uuid4().hex[:8]}"
        folder.publish_note(f"{name}.json", config_json)
        build_df().write.parquet(f"{folder.path}/{name}")
    return f"{folder.path}/{name}"
