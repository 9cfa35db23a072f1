"""A folder's change log: put and delete events that may arrive late or be duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell.functions.names import is_indexable
from phrasewell.operators.documents import tokenize
from phrasewell.scale.as_of import find_next_events
from phrasewell.scale.ranking import top_k
from phrasewell.scale.snapshots import checkpoint, snapshot

PUT = "put"
DELETE = "delete"


def _is_known_change_kind() -> Column:
    return F.col("change_kind").isin(PUT, DELETE)


def get_unknown_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes that are neither puts nor deletes."""
    return changes.filter(~_is_known_change_kind()).distinct()


def get_latest_per_key(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest row for each key, by ``changed_at`` and then ``change_id``."""
    return top_k(changes, [key], [F.desc("changed_at"), F.desc("change_id")], 1).drop(
        "rank"
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest put or delete for each file."""
    return get_latest_per_key(changes.filter(_is_known_change_kind()), "file_name")


def get_effective_changes(changes: DataFrame) -> DataFrame:
    """Return the last put or delete per top-level text file and timestamp. Deletes have null text."""
    file_text = F.when(F.col("change_kind") == PUT, F.col("file_text")).alias(
        "file_text"
    )
    indexable_changes = changes.filter(
        _is_known_change_kind() & is_indexable("file_name")
    )
    deduplicated = top_k(
        indexable_changes, ["file_name", "changed_at"], [F.desc("change_id")], 1
    )
    return deduplicated.select("file_name", file_text, "changed_at", "change_id")


def build_file_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history ``(file_name, file_text, since, until)`` of top-level text files.

    Deletes have null text, and the current version has a null ``until``.
    """
    effective_changes = get_effective_changes(changes)
    versions = checkpoint(
        effective_changes.selectExpr("file_name", "file_text", "changed_at AS at")
    )
    change_times = versions.drop("file_text")
    next_changes = snapshot(find_next_events(change_times, change_times, "file_name"))
    return versions.join(next_changes.lookup, ["file_name", "at"], "left").selectExpr(
        "file_name", "file_text", "at AS since", "event.at AS until"
    )


def filter_indexable_puts(changes: DataFrame) -> DataFrame:
    """Return the changes that write a new version of a top-level text file."""
    return changes.filter((F.col("change_kind") == PUT) & is_indexable("file_name"))


def build_version_documents(puts: DataFrame) -> DataFrame:
    """Tokenize already deduplicated puts into one document each, with the change id as ``doc_id``."""
    return tokenize(puts, "change_id", "file_text", keep=["file_name", "changed_at"])


def apply_changes(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the folder's ``(file_name, file_text)`` rows after applying upserts and deletes."""
    latest_changes = checkpoint(get_latest_changes(changes))
    unchanged = files.join(
        snapshot(latest_changes.select("file_name")).lookup, "file_name", "left_anti"
    )
    upserts = latest_changes.filter(F.col("change_kind") == PUT).select(
        "file_name", "file_text"
    )
    return unchanged.select(*upserts.columns).union(upserts)
