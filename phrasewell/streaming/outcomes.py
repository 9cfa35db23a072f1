"""Cache of whether each search seen by a stream has a match in a static index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewell.operators.index import Index
from phrasewell.operators.pages import count_matches
from phrasewell.scale.snapshots import Snapshot, snapshot
from phrasewell.streaming.job import StreamJob


class SearchResultCache:
    """A cache backed by one of a job's tables, so each search runs against the index only once."""

    def __init__(self, job: StreamJob, index: Index):
        self._index = index
        self._table = job.table("outcomes", "search string, has_match boolean")

    def answered(self, searches: DataFrame, batch_id: int) -> Snapshot:
        """Return ``(search, has_match)`` for searches with a match. Call once in every batch."""
        distinct_searches = snapshot(searches.select("search").dropna().distinct())
        cached = snapshot(self._table.read_matching(distinct_searches, batch_id))
        new_entries = None
        if cached.n_rows < distinct_searches.n_rows:
            cache_misses = distinct_searches.rows.join(
                cached.lookup, "search", "left_anti"
            )
            match_counts = distinct_searches.with_rows(
                count_matches(self._index, cache_misses)
            )
            new_entries = cache_misses.join(match_counts.lookup, "search", "left")
            new_entries = new_entries.withColumn("has_match", F.isnotnull("n_matches"))
        self._table.write(new_entries, batch_id)
        return snapshot(
            cached.rows.union(self._table.read_batch(batch_id)).filter("has_match")
        )
