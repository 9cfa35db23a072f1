"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``labels`` and ``benchmark`` tables. Each stage processes the full output of the previous one,
and all but the last preserve their input columns.

The first stage drops null and empty texts, and the third deduplicates repeated rows and copies.
Long texts are not truncated, null ids sort last, and empty input produces empty output.
Extra columns are passed through unchanged, regardless of their names.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewell.llm.corpus import unpack_row_struct, row_struct
from phrasewell.llm.decontamination import find_benchmark_leaks
from phrasewell.llm.line_dedup import deduplicate_lines
from phrasewell.llm.near_dedup import drop_near_duplicates
from phrasewell.llm.quality import apply_rules, calibrate_rules
from phrasewell.llm.queries import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    SEQUENCE_LENGTHS,
    TOKENIZER_FILE,
    pack_documents,
)
from phrasewell.llm.stages import get_or_create_stage_table, get_table_version
from phrasewell.plans.common import resolve_output_folder
from phrasewell.scale.snapshots import snapshot
from phrasewell.session import create_session
from phrasewell.sources.filesystem import Folder, literal_path

SETTINGS = {
    "quality_rules": {"max_false_rejection": 0.05, "confidence": 0.95},
    "line_dedup": {"min_similarity": 0.8, "target_recall": 0.95},
    "near_dedup": {"shingle_words": 3, "max_distance": 2},
    "decontamination": {"max_edit_share": 0.2, "target_recall": 0.95},
    "packing": {"tokenizer": TOKENIZER_FILE, "lengths": SEQUENCE_LENGTHS},
}
# Tables that a stage reads from the data directory in addition to its input documents.
SIDE_TABLES = {"quality_rules": [LABELS], "decontamination": [BENCHMARK, DOCUMENTS]}


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base or calibrated quality rules."""
    thresholds = calibrate_rules(
        docs, LABELS.read(spark, sf_dir), **SETTINGS["quality_rules"]
    )
    return unpack_row_struct(
        apply_rules(_select_with_row_struct(docs, "lang"), thresholds).filter("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents that become blank as a result.

    If an ``n_chars`` column exists, it is updated to the length of the remaining text.
    """
    text = F.col("text")
    row_without_text = row_struct().withField("text", F.lit("")).alias("row")
    deduped_df = deduplicate_lines(
        docs.select("doc_id", text, row_without_text), **SETTINGS["line_dedup"]
    )
    remaining_df = deduped_df.filter(
        (F.col("n_lines_removed") == 0) | text.rlike(r"\S")
    )
    length_override = (
        {"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {}
    )
    return unpack_row_struct(remaining_df, text=text, **length_override)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, **SETTINGS["near_dedup"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or did before line deduplication.

    Removing one line of an item prevents a match but leaves the rest in the text, so the original
    document is checked too: the ``documents`` row with the same id that contains all its lines.
    A document with a null id has no original and is checked on its current text only.
    """
    origin_key = F.coalesce("doc_id", F.xxhash64("text"))
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    originals_df = DOCUMENTS.read(spark, sf_dir)
    versions_df = docs.select("doc_id", "text").union(
        originals_df.select("doc_id", "text")
    )
    benchmark_df = BENCHMARK.read(spark, sf_dir)
    checked_df = find_benchmark_leaks(
        versions_df, benchmark_df, **SETTINGS["decontamination"]
    )
    contaminated_df = checked_df.filter("contaminated").select(
        origin_key.alias("origin"), line_hashes.alias("lines")
    )
    join_condition = (origin_key == F.col("origin")) & (
        F.size(F.array_except(line_hashes, "lines")) == 0
    )
    return unpack_row_struct(
        _select_with_row_struct(docs).join(
            snapshot(contaminated_df.distinct()).lookup, join_condition, "left_anti"
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences."""
    return pack_documents(docs, **SETTINGS["packing"])


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output.

    Each stage's table is stored under ``output_dir`` with a record of its inputs and settings.
    Later runs reuse a table only if it is complete and its inputs and settings are unchanged.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    docs = DOCUMENTS.read(spark, sf_dir)
    path = DOCUMENTS.folder(spark, sf_dir).path
    for name, stage in STAGES:
        input_paths = [
            path,
            *(table.folder(spark, sf_dir).path for table in SIDE_TABLES.get(name, [])),
        ]
        versions = [get_table_version(spark, input_path) for input_path in input_paths]
        manifest = {"inputs": versions, "settings": SETTINGS.get(name)}
        folder = Folder(spark, f"{output_dir}/{name}")
        path = get_or_create_stage_table(
            folder, manifest, partial(stage, spark, docs, sf_dir)
        )
        docs = spark.read.parquet(literal_path(path))
    return docs


def _select_with_row_struct(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs plus the full ``row`` as a struct, to avoid name collisions."""
    return docs.select("doc_id", "text", *extra_cols, row_struct().alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(create_session(), arguments.data_dir, arguments.output_dir)
