"""Change detection between a folder's documents and an index, using only the postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewell.scale.snapshots import checkpoint, snapshot

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"
UNCHANGED = "unchanged"


def compare_postings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(doc_id, action, n_terms_gained, n_terms_lost)`` for every document in either input.

    A document is unchanged if it has the same tokens in the same order. This is checked with a
    128-bit digest of its postings, so only the terms of changed documents are shuffled.
    """
    columns = ["doc_id", "term", "positions"]
    tagged_old = old.select(*columns, F.lit(False).alias("is_new"))
    all_postings = tagged_old.union(new.select(*columns, F.lit(True)))
    is_new = F.col("is_new")
    # Postings present in both inputs cancel out under XOR.
    hash_differs = [
        F.bit_xor(F.xxhash64(F.lit(seed), "term", "positions")) != 0 for seed in (1, 2)
    ]
    action = (
        F.when(F.bool_and(is_new), ADDED)
        .when(~F.bool_or(is_new), REMOVED)
        .when(hash_differs[0] | hash_differs[1], CHANGED)
        .otherwise(UNCHANGED)
    )
    term_counts = F.count_if(is_new).alias("n_new"), F.count_if(~is_new).alias("n_old")
    actions = checkpoint(
        all_postings.groupBy("doc_id").agg(action.alias("action"), *term_counts)
    )

    changed_ids = snapshot(actions.filter(F.col("action") == CHANGED).select("doc_id"))
    posting_counts = (
        all_postings.join(changed_ids.lookup, "doc_id", "left_semi")
        .groupBy("doc_id", "term")
        .count()
    )
    shared_counts = snapshot(
        posting_counts.groupBy("doc_id").agg(
            F.count_if(F.col("count") > 1).alias("n_kept")
        )
    )
    n_shared = F.coalesce("n_kept", F.least("n_new", "n_old"))
    return actions.join(shared_counts.lookup, "doc_id", "left").select(
        "doc_id",
        "action",
        (F.col("n_new") - n_shared).alias("n_terms_gained"),
        (F.col("n_old") - n_shared).alias("n_terms_lost"),
    )
