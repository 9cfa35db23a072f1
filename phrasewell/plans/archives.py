"""Jobs that process archived index files whose source documents are no longer available."""

from pyspark.sql import DataFrame, SparkSession

from phrasewell.operators import archives
from phrasewell.operators.index import PostingsIndex
from phrasewell.operators.search import search_table
from phrasewell.plans.common import resolve_output_folder
from phrasewell.sources.index_files import (
    damaged_lines,
    parse_index_lines,
    write_imported_index,
)
from phrasewell.sources.tables import ARCHIVE_LINES, SAVED_SEARCHES, write_table


def index_file_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse archived index lines into a postings table and quarantine malformed lines."""
    folder = resolve_output_folder(spark, output_dir)
    lines = ARCHIVE_LINES.read(spark, data_dir)
    write_table(damaged_lines(lines), f"{folder}/quarantined_lines")
    return write_table(
        _rename_id_to_label(parse_index_lines(lines)), f"{folder}/archived_postings"
    )


def index_segment_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each archived document's latest version into one index file and return its postings."""
    postings = _read_latest_postings(spark, data_dir)
    write_imported_index(
        postings, f"{resolve_output_folder(spark, output_dir)}/merged_index"
    )
    merged = _rename_id_to_label(PostingsIndex(postings).weigh(postings))
    return merged.select("term", "label", "segment_id", "positions", "df")


def index_text_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the archives by reconstructing each document's text from its postings."""
    return _rename_id_to_label(
        archives.reconstruct_texts(
            parse_index_lines(ARCHIVE_LINES.read(spark, data_dir))
        )
    )


def search_from_index_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term weights for the archived documents and rank them for each saved search."""
    index = PostingsIndex(_read_latest_postings(spark, data_dir))
    return _rename_id_to_label(
        search_table(index, SAVED_SEARCHES.read(spark, data_dir))
    ).drop("query_text")


def _read_latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.get_latest_versions(
        parse_index_lines(ARCHIVE_LINES.read(spark, data_dir))
    )


def _rename_id_to_label(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("doc_id", "label")
