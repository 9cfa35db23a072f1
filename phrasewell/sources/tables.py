"""Input table definitions with explicit schemas, and helpers to read and write Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from phrasewell.sources.filesystem import Folder, literal_path

_FULL_TASK_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Table:
    """An input table, stored as ``<name>.parquet`` in a data directory."""

    name: str
    schema: str
    spread_by: str | None = None

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table.

        A text table too small to give every core an input split is repartitioned first, since
        parsing text costs far more than shuffling it. Large tables are never repartitioned.
        """
        df = self.read_in_place(spark, data_dir)
        if self.spread_by:
            n_cores = spark.sparkContext.defaultParallelism
            n_files, n_bytes = self.folder(spark, data_dir).usage()
            if n_files < n_cores and n_bytes < n_cores * _FULL_TASK_BYTES:
                return df.repartition(n_cores, self.spread_by)
        return df

    def folder(self, spark: SparkSession, data_dir: str) -> Folder:
        """Return the table's storage location."""
        return Folder(spark, f"{data_dir}/{self.name}.parquet")

    def read_in_place(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table without repartitioning, for jobs that start with a shuffle."""
        return read_table(spark, self.schema, f"{data_dir}/{self.name}.parquet")

    def read_stream(
        self,
        spark: SparkSession,
        source_dir: str,
        max_files_per_trigger: int | None = None,
    ) -> DataFrame:
        """Stream Parquet files with this table's schema as they arrive in ``source_dir``."""
        reader = spark.readStream.schema(self.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(source_dir)


CORPUS_FILES = Table(
    "corpus_files",
    "file_name string, collection_name string, file_text string, modified_at timestamp",
    spread_by="file_name",
)
FILE_CHANGES = Table(
    "file_changes",
    "change_id bigint, file_name string, change_kind string, file_text string,"
    " changed_at timestamp, logged_at timestamp",
)
ARCHIVE_LINES = Table(
    "archive_lines", "segment_id bigint, index_line string", spread_by="index_line"
)
QUERY_LOG = Table(
    "query_log",
    "query_id bigint, user_id bigint, query_text string, asked_at timestamp, logged_at timestamp",
)
SAVED_SEARCHES = Table("saved_searches", "search_id bigint, query_text string")
TEST_TOPICS = Table(
    "test_topics", "topic_id bigint, query_text string, held_out boolean"
)
JUDGMENTS = Table("judgments", "topic_id bigint, file_name string, grade int")
FILE_SUBJECTS = Table(
    "file_subjects", "file_name string, subject string, held_out boolean"
)
EDITED_PASSAGES = Table(
    "edited_passages",
    "passage_id bigint, passage_text string, edited_text string",
    spread_by="passage_id",
)
DOCUMENTS = Table("documents", "doc_id bigint, text string", spread_by="doc_id")


def read_table(spark: SparkSession, schema: StructType | str, *paths: str) -> DataFrame:
    """Read Parquet paths with an explicit schema, or return an empty DataFrame if none is given."""
    if not paths:
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return (
            spark.range(0)
            .select(F.inline(F.lit(None).cast(ArrayType(struct_type))))
            .limit(0)
        )
    return spark.read.schema(schema).parquet(*map(literal_path, paths))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    Folder(df.sparkSession, path).check_replaceable()
    df.write.parquet(path, mode="overwrite")
    return read_table(df.sparkSession, df.schema, path)
