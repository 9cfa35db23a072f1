"""Jobs that build, export and maintain the positional index."""

from pyspark.sql import DataFrame, SparkSession

from phrasewell.functions.names import is_indexable
from phrasewell.functions.weights import safe_divide
from phrasewell.operators import posting_lists
from phrasewell.operators.changes import get_unknown_changes
from phrasewell.operators.versions import build_version_history
from phrasewell.plans.common import (
    rename_id_to_file_name,
    load_corpus_documents,
    build_corpus_index,
    resolve_output_folder,
    save_corpus_postings,
)
from phrasewell.sources.index_files import write_index_file
from phrasewell.sources.index_store import IndexStore
from phrasewell.sources.tables import CORPUS_FILES, FILE_CHANGES, write_table


def positional_index_zero_based(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the index file with file name labels and 0-based positions, and return its entries."""
    folder = f"{resolve_output_folder(spark, output_dir)}/positional_index_zero_based"
    return write_index_file(
        load_corpus_documents(spark, data_dir), folder, "file-names"
    ).entries()


def positional_index_nested(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the index as a table of nested records, in blocks of 1,000 documents."""
    blocks = posting_lists.nested_index(load_corpus_documents(spark, data_dir))
    return write_table(
        blocks, f"{resolve_output_folder(spark, output_dir)}/nested_index"
    )


def index_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 10 lines of the index file."""
    return posting_lists.index_head(load_corpus_documents(spark, data_dir))


def model_save_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the weighted index, reload it, and return its postings using only the stored tables."""
    store = IndexStore(spark, f"{resolve_output_folder(spark, output_dir)}/index")
    store.save(build_corpus_index(spark, data_dir))
    return _read_stored_postings(store).select(
        "term", "file_name", "positions", "df", "idf", "doc_length"
    )


def index_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the file changes into the saved index, refresh its weights and return its postings.

    The corpus is only read if the output directory has no saved index yet. Changes with an
    unknown type are written to a quarantine table.
    """
    folder = resolve_output_folder(spark, output_dir)
    store = IndexStore(spark, f"{folder}/index")
    if not store.exists():
        save_corpus_postings(spark, data_dir, store)
    changes = FILE_CHANGES.read(spark, data_dir)
    write_table(get_unknown_changes(changes), f"{folder}/quarantined_changes")
    store.merge(changes)
    store.refresh()
    unit_weight = safe_divide("weight", "doc_length").alias("unit_weight")
    return _read_stored_postings(store).select(
        "term", "file_name", "positions", "idf", unit_weight
    )


def document_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each document's versions with validity intervals and inserted/deleted token counts."""
    files = CORPUS_FILES.read(spark, data_dir)
    changes = FILE_CHANGES.read(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/document_history"
    return write_table(build_version_history(files, changes), path)


def read_index_contents(store: IndexStore) -> DataFrame:
    """Read a full saved index as ``(file_name, term, positions, unit_weight, change_id)`` rows.

    A text file with no indexed document after its latest change gets a single tombstone row,
    with only ``file_name`` and ``change_id`` set.
    """
    index = store.open()
    weighted_postings = index.weigh(store.postings()).join(
        index.lengths.lookup, "doc_id"
    )
    unit_weight = safe_divide("weight", "doc_length").alias("unit_weight")
    active_postings = weighted_postings.select(
        "doc_id", "term", "positions", unit_weight, "change_id"
    )
    latest_changes = (
        store.versions().filter(is_indexable("doc_id")).select("doc_id", "change_id")
    )
    tombstones = latest_changes.join(index.lengths.lookup, "doc_id", "left_anti")
    return rename_id_to_file_name(
        active_postings.unionByName(tombstones, allowMissingColumns=True)
    )


def _read_stored_postings(store: IndexStore) -> DataFrame:
    index = store.open()
    return rename_id_to_file_name(
        index.weigh(index.postings()).join(index.lengths.lookup, "doc_id")
    )
