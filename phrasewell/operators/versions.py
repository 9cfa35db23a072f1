"""Build document version history from a corpus snapshot and its change log."""

from collections.abc import Hashable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell.functions import text
from phrasewell.functions.names import is_indexable
from phrasewell.operators.changes import get_effective_changes
from phrasewell.scale.columns import with_computed
from phrasewell.scale.ranking import rank_within_groups
from phrasewell.scale.snapshots import (
    Snapshot,
    checkpoint,
    join_selective,
    with_merge_hint,
    snapshot,
)

_STRIP_TOKENS = 4096


def build_version_history(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of top-level text files, with one row per change in tokens.

    Each file starts empty, takes its content from ``files``, then has its puts and deletes applied.
    Each version has a 1-based ``version_no``, the ``change_id`` and ``valid_from`` of its change
    (null for the initial content), a ``valid_to`` (null for the latest version), and an ``action``:
    added, changed or removed. ``n_inserted`` and ``n_deleted`` count the tokens outside the longest
    common subsequence with the previous version.

    States are sorted without their text, and there is no limit on the number of states per file.
    """
    initial_files = files.filter(is_indexable("file_name")).select(
        "file_name", "file_text"
    )
    revisions = initial_files.unionByName(
        get_effective_changes(changes), allowMissingColumns=True
    )
    states = checkpoint(
        with_computed(revisions, tokens=text.tokens("file_text")).select(
            F.struct("file_name", "changed_at", "change_id").alias("state"),
            F.size("tokens").cast("long").alias("n_tokens"),
            text.join_tokens("tokens").alias("words"),
        )
    )
    digests = states.select("state", "n_tokens", F.sha2("words", 256).alias("digest"))
    has_changed = F.coalesce(
        F.col("digest") != F.col("before.digest"), F.col("n_tokens") > 0
    )
    versions = _number_states(
        _with_offset_row(_number_states(digests), -1, "before").filter(has_changed)
    )

    n_before = F.zeroifnull("before.n_tokens")
    n_common = F.zeroifnull("n_common")
    edits = snapshot(
        versions.filter(F.least("n_tokens", n_before) > 0).select("state", "before")
    )
    common_counts = snapshot(_count_common_tokens(edits, states))
    action = F.when(n_before == 0, "added").when(F.col("n_tokens") == 0, "removed")
    return (
        _with_offset_row(versions, 1, "after")
        .join(common_counts.lookup, "state", "left")
        .select(
            "file_name",
            F.col("number").alias("version_no"),
            "state.change_id",
            F.col("state.changed_at").alias("valid_from"),
            F.col("after.state.changed_at").alias("valid_to"),
            action.otherwise("changed").alias("action"),
            (F.col("n_tokens") - n_common).alias("n_inserted"),
            (n_before - n_common).alias("n_deleted"),
        )
    )


def lcs_length(
    a: Sequence[Hashable], b: Sequence[Hashable], chunk_size: int = _STRIP_TOKENS
) -> int:
    """Return the length of the longest common subsequence (LCS).

    Uses a bit-parallel algorithm (Crochemore et al., 2001): each dynamic programming row is a bit
    vector with a 0 wherever the LCS length increases, and is updated with a single addition.
    Processing ``a`` in chunks keeps memory usage linear.
    """
    length, carries = 0, bytearray(len(b))
    for start in range(0, len(a), chunk_size):
        chunk = a[start : start + chunk_size]
        match_masks = {}
        for i, token in enumerate(chunk):
            match_masks[token] = match_masks.get(token, 0) | 1 << i
        row = full_mask = (1 << len(chunk)) - 1
        for j, token in enumerate(b):
            matched = row & match_masks.get(token, 0)
            total = row + matched + carries[j]
            carries[j] = total >> len(chunk)
            row = (total | row - matched) & full_mask
        length += len(chunk) - row.bit_count()
    return length


def _number_states(states: DataFrame) -> DataFrame:
    """Add a chronological row ``number`` per file, starting with its initial content."""
    keyed_states = states.drop("number").withColumn(
        "file_name", F.col("state.file_name")
    )
    return checkpoint(
        rank_within_groups(keyed_states, ["file_name"], ["state.changed_at"], "number")
    )


def _with_offset_row(numbered: DataFrame, offset: int, output_col: str) -> DataFrame:
    """Add the same file's row at ``number + offset`` as a struct (lag/lead via a self-join)."""
    row_struct = F.struct("state", "n_tokens", "digest").alias(output_col)
    offset_rows = numbered.select(
        "file_name", (F.col("number") - offset).alias("number"), row_struct
    )
    return numbered.join(with_merge_hint(offset_rows), ["file_name", "number"], "left")


def _count_common_tokens(edits: Snapshot, states: DataFrame) -> DataFrame:
    texts = states.select("state", "words")
    previous_states = edits.with_rows(
        edits.rows.selectExpr("state AS later", "before.state")
    )
    previous_texts = join_selective(texts, previous_states, "state").selectExpr(
        "later AS state", "words AS old_words"
    )
    text_pairs = join_selective(texts, edits, "state").join(
        with_merge_hint(previous_texts), "state"
    )
    return text_pairs.select(
        "state", _lcs_length_column("old_words", "words").alias("n_common")
    )


def _lcs_length_column(left_col: str, right_col: str) -> Column:
    @F.arrow_udf("long")
    def lcs_length_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = (
            (a.as_py().split(" "), b.as_py().split(" ")) for a, b in zip(left, right)
        )
        return pa.array([lcs_length(*pair) for pair in pairs], pa.int64())

    return lcs_length_udf(left_col, right_col)
