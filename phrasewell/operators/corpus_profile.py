"""Exact corpus and vocabulary statistics, for sizing and tuning an index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasewell.functions import names, text, times
from phrasewell.scale.columns import with_computed
from phrasewell.scale.ranking import with_running_totals
from phrasewell.scale.snapshots import Snapshot, checkpoint


def compute_corpus_stats(files: DataFrame) -> DataFrame:
    """Return one row of file, document, term, token and posting counts, using a single scan."""
    file_text = F.when(names.is_indexable("file_name"), F.col("file_text"))
    term_stats = _count_per_term(
        with_computed(files, tokens=text.tokens(file_text)), []
    )
    is_term = F.isnotnull("term")
    return term_stats.agg(
        F.sum("n_rows").alias("n_files"),
        F.sum(F.when(is_term, F.col("n_rows"))).alias("n_documents"),
        F.count("term").alias("n_terms"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.when(is_term, F.col("df"))).alias("n_postings"),
    ).fillna(0)


def compute_vocabulary_growth(documents: DataFrame, time_column: str) -> DataFrame:
    """Count documents, tokens, terms and first-seen terms per UTC month, with running totals.

    Documents with a null timestamp are excluded. Each term's window partition has at most one
    row per month.
    """
    dated_documents = documents.filter(F.isnotnull(time_column)).withColumn(
        "month_start", F.trunc(times.utc_date(time_column), "month")
    )
    first_month = F.min("month_start").over(Window.partitionBy("term"))
    monthly_stats = checkpoint(
        _count_per_term(dated_documents, ["month_start"])
        .withColumn("is_new", F.col("month_start") == first_month)
        .groupBy("month_start")
        .agg(
            F.sum("n_rows").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
            F.count("*").alias("n_terms"),
            F.count_if("is_new").alias("n_new_terms"),
        )
    )
    return with_running_totals(
        monthly_stats,
        ["month_start"],
        total_tokens=F.col("n_tokens"),
        total_terms=F.col("n_new_terms"),
    )


def _count_per_term(tokenized: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute each term's document frequency (``df``) per group.

    Row and token counts are attributed to each row's first term, or to null if it has no tokens.
    """
    exploded_terms = F.posexplode_outer(F.array_distinct("tokens")).alias(
        "term_no", "term"
    )
    is_first = F.zeroifnull("term_no") == 0
    return (
        tokenized.select(
            *group_keys, F.size("tokens").alias("n_tokens"), exploded_terms
        )
        .groupBy("term", *group_keys)
        .agg(
            F.count("*").alias("df"),
            F.count_if(is_first).alias("n_rows"),
            F.sum(F.when(is_first, F.col("n_tokens"))).alias("n_tokens"),
        )
    )


def compute_frequency_bands(vocabulary: Snapshot) -> DataFrame:
    """Group terms by ``df`` rounded down to a power of two, and compute statistics per band."""
    top_term = F.min(F.struct(-F.col("n_occurrences"), "term"))["term"]
    return vocabulary.rows.groupBy(
        F.expr("shiftleft(1L, length(bin(df)) - 1)").alias("df_from")
    ).agg(
        F.count("*").alias("n_terms"),
        F.sum("df").alias("n_postings"),
        F.sum("n_occurrences").alias("n_tokens"),
        (F.sum("n_occurrences") / vocabulary.totals["n_tokens"]).alias("token_share"),
        top_term.alias("top_term"),
    )
