"""Tokenization, term counts and postings.

A *document* is a row with a ``doc_id`` and a non-empty array of ``tokens``. Counts and positions
are computed by sorting the tokens within each row, so only the catalog requires a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from phrasewell.functions import names, text
from phrasewell.scale.columns import with_computed
from phrasewell.scale.ranking import number_rows
from phrasewell.scale.snapshots import checkpoint

# A token that never occurs in tokenized text.
SENTINEL_TOKEN = ""


def tokenize(
    texts: DataFrame, id_column: str, text_column: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Tokenize a DataFrame of unique ids and texts into documents, dropping rows with no tokens."""
    renamed = texts.select(
        F.col(id_column).alias("doc_id"), *keep, F.col(text_column).alias("_text")
    )
    tokenized = with_computed(renamed, tokens=text.tokens("_text")).drop("_text")
    return tokenized.filter(F.size("tokens") > 0)


def tokenize_files(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Tokenize the top-level text files in ``(file_name, file_text)`` rows into documents."""
    return tokenize(
        files.filter(names.is_indexable("file_name")), "file_name", "file_text", keep
    )


def with_document_number(df: DataFrame) -> DataFrame:
    """Add ``doc_no``, the sort key for file names and labels. Non-string ids sort by value."""
    is_string_id = isinstance(df.schema["doc_id"].dataType, StringType)
    doc_no = (
        names.document_number("doc_id") if is_string_id else F.lit(None).cast("long")
    )
    return df.withColumn("doc_no", doc_no)


def with_sentinel_token(documents: DataFrame) -> DataFrame:
    """Append `SENTINEL_TOKEN` to every document, so its document frequency is the corpus size."""
    return documents.withColumn("tokens", F.array_append("tokens", SENTINEL_TOKEN))


def explode_tokens(documents: DataFrame) -> DataFrame:
    """Return one row per token, adding its 1-based ``position`` and the token as ``term``."""
    exploded = documents.select("*", F.posexplode("tokens").alias("position", "term"))
    return exploded.withColumn("position", F.col("position") + 1)


def explode_ngrams(documents: DataFrame, n: int) -> DataFrame:
    """Return one row per n-gram, adding its start ``position`` and its tokens as ``words``."""
    ngram_starts = explode_tokens(documents).filter(
        F.col("position") + (n - 1) <= F.size("tokens")
    )
    return ngram_starts.withColumn(
        "words", F.slice("tokens", F.col("position"), n)
    ).drop("term")


def with_term_counts(df: DataFrame) -> DataFrame:
    """Add ``terms``, the distinct ``tokens`` in ascending order, and their counts ``tfs``."""
    runs = _with_run_ends(with_computed(df, _sorted=F.sort_array("tokens")))
    term_counts = with_computed(
        runs,
        terms=F.transform("_ends", lambda end: F.get("_sorted", end - 1)),
        tfs=F.transform("_ends", lambda end, run_index: end - _run_start(run_index)),
    )
    return term_counts.drop("_sorted", "_ends")


def explode_term_counts(term_counts: DataFrame) -> DataFrame:
    """Explode the arrays from `with_term_counts` into one row per ``term``, with its ``tf``."""
    exploded = term_counts.select("*", F.posexplode("terms").alias("_run", "term"))
    exploded = exploded.withColumn("tf", F.get("tfs", F.col("_run")).cast("long"))
    return exploded.drop("tokens", "terms", "tfs", "_run")


def postings(documents: DataFrame, first_position: int = 1) -> DataFrame:
    """Return one row per document and ``term``, with its ``tf`` and ascending ``positions``."""
    positions = F.sequence(
        F.lit(first_position), F.size("tokens") + (first_position - 1)
    )
    return group_by_token(documents, positions=positions).select(
        "term",
        *(column for column in documents.columns if column != "tokens"),
        F.size("positions").cast("long").alias("tf"),
        "positions",
    )


def group_by_token(df: DataFrame, **aligned: Column) -> DataFrame:
    """Explode each row into its sorted, distinct ``tokens``, as ``term`` and ``term_no``.

    Each ``aligned`` array has one element per token, and is sliced to the elements for that term.
    """
    zipped = F.arrays_zip(
        "tokens", *(values.alias(name) for name, values in aligned.items())
    )
    ordered = with_computed(df, _zipped=F.sort_array(zipped)).drop("tokens")
    unzipped = with_computed(
        ordered,
        _sorted=F.col("_zipped.tokens"),
        **{name: F.col(f"_zipped.{name}") for name in aligned},
    )
    runs = _with_run_ends(unzipped.drop("_zipped"))
    start = _run_start(F.col("_run"))
    return runs.select("*", F.posexplode("_ends").alias("_run", "_end")).select(
        *(column for column in df.columns if column not in ("tokens", *aligned)),
        F.get("_sorted", start).alias("term"),
        (F.col("_run") + 1).alias("term_no"),
        *(
            F.slice(name, start + 1, F.col("_end") - start).alias(name)
            for name in aligned
        ),
    )


def _with_run_ends(df: DataFrame) -> DataFrame:
    """Add ``_ends``, the exclusive end offset of each run of equal tokens in ``_sorted``."""
    offsets = F.slice(F.sequence(F.lit(0), F.size("_sorted")), 2, F.size("_sorted"))
    ends = F.filter(
        offsets, lambda i: ~F.get("_sorted", i - 1).eqNullSafe(F.get("_sorted", i))
    )
    return with_computed(df, _ends=ends)


def _run_start(run_index: Column) -> Column:
    return F.coalesce(F.get("_ends", run_index - 1), F.lit(0))


def build_catalog(files: DataFrame) -> DataFrame:
    """List every file as ``indexed``, ``empty`` or ``ignored``, with its label and number.

    ``doc_order`` is an indexed file's 1-based sort position in reports and tied search results.
    """
    is_indexable = names.is_indexable("file_name")
    file_metadata = checkpoint(
        files.select(
            "file_name",
            F.when(is_indexable, names.label("file_name")).alias("label"),
            F.when(is_indexable, names.document_number("file_name")).alias("doc_no"),
            F.when(is_indexable, F.size(text.tokens("file_text")).cast("long")).alias(
                "n_tokens"
            ),
        )
    )
    is_indexed = F.coalesce(F.col("n_tokens") > 0, F.lit(False))
    sort_keys = [is_indexed.desc(), F.asc_nulls_last("doc_no"), "file_name"]
    return number_rows(file_metadata, sort_keys, "place").select(
        "file_name",
        F.when(is_indexed, "indexed")
        .when(is_indexable, "empty")
        .otherwise("ignored")
        .alias("status"),
        "label",
        "doc_no",
        "n_tokens",
        F.when(is_indexed, F.col("place")).alias("doc_order"),
    )
