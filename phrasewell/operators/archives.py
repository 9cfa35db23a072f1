"""Operations on postings read from archived index files, one file per ``segment_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewell.functions import text
from phrasewell.scale.snapshots import checkpoint, snapshot


def get_latest_versions(postings: DataFrame) -> DataFrame:
    """Return each document's postings from the highest ``segment_id`` that contains it."""
    checkpointed = checkpoint(postings)
    latest_segments = snapshot(
        checkpointed.groupBy("doc_id").agg(F.max("segment_id").alias("segment_id"))
    )
    return checkpoint(
        checkpointed.join(latest_segments.lookup, ["doc_id", "segment_id"], "left_semi")
    )


def reconstruct_texts(postings: DataFrame) -> DataFrame:
    """Rebuild each archived document's tokens, counting missing and conflicting positions.

    Conflicts resolve to the lexicographically smallest term. Missing positions are skipped.
    """
    terms_by_position = (
        postings.select(
            "doc_id", "segment_id", "term", F.explode("positions").alias("position")
        )
        .groupBy("doc_id", "segment_id", "position")
        .agg(F.min("term").alias("term"), F.count("*").alias("n_claims"))
    )
    ordered_tokens = F.sort_array(F.collect_list(F.struct("position", "term")))["term"]
    return terms_by_position.groupBy("segment_id", "doc_id").agg(
        F.max("position").alias("last_position"),
        (F.max("position") - F.count("*")).alias("n_missing"),
        F.count_if(F.col("n_claims") > 1).alias("n_conflicts"),
        text.join_tokens(ordered_tokens).alias("recovered_text"),
    )
