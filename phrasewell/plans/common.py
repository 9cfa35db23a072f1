"""Input and output helpers shared by the jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from phrasewell.operators.documents import postings, tokenize_files
from phrasewell.operators.index import TextIndex, count_vocabulary
from phrasewell.scale.snapshots import Snapshot
from phrasewell.session import new_shared_folder
from phrasewell.sources.index_store import BYTES_PER_POSTING, IndexStore
from phrasewell.sources.tables import CORPUS_FILES


def load_corpus_documents(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Load and tokenize the corpus's top-level text files, dropping those with no tokens."""
    return tokenize_files(CORPUS_FILES.read(spark, data_dir), keep)


def build_corpus_index(
    spark: SparkSession, data_dir: str, positional: bool = True
) -> TextIndex:
    """Build an index over the full corpus."""
    return TextIndex(load_corpus_documents(spark, data_dir), positional)


def build_corpus_vocabulary(spark: SparkSession, data_dir: str) -> Snapshot:
    """Compute the corpus vocabulary and term statistics without building a full index."""
    return count_vocabulary(load_corpus_documents(spark, data_dir))


def save_corpus_postings(spark: SparkSession, data_dir: str, store: IndexStore) -> None:
    """Save the corpus postings in a single pass, as the base index for incremental merges."""
    _, n_bytes = CORPUS_FILES.folder(spark, data_dir).usage()
    store.save_postings(
        postings(load_corpus_documents(spark, data_dir)), n_bytes // BYTES_PER_POSTING
    )


def rename_id_to_file_name(df: DataFrame) -> DataFrame:
    """Rename ``doc_id`` to ``file_name`` to match the corpus schema."""
    return df.withColumnRenamed("doc_id", "file_name")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new directory on shared storage."""
    return output_dir or new_shared_folder(spark, "output")
