"""TF-IDF indexes built from either tokenized documents or postings."""

from abc import ABC, abstractmethod
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewell.functions import weights
from phrasewell.operators import documents, matching
from phrasewell.scale.snapshots import Snapshot, checkpoint, join_by_frequency, snapshot


class Index(ABC):
    """Base class providing term counts, TF-IDF statistics and search matching for a corpus.

    A term's ``weight`` in a document is its raw count times its idf. A document's ``doc_length``
    is the L2 norm of its weights, and ``unit_weight`` is ``weight / doc_length``.
    Statistics are computed lazily and persisted to shared storage.
    """

    spark: SparkSession
    n_documents: int

    @abstractmethod
    def counts(self, doc_attributes: DataFrame | None = None) -> DataFrame:
        """Return ``(doc_id, term, tf)``, inner-joined to any ``doc_attributes`` on ``doc_id``."""

    @abstractmethod
    def postings(self) -> DataFrame:
        """Return the positional postings as ``(term, doc_id, tf, positions)``."""

    @abstractmethod
    def match(self, searches: Snapshot) -> DataFrame:
        """Return one row per prepared search and matching ``doc_id``.

        ``word_tfs`` holds the document's term frequency for each of the search's ``words``.
        """

    def count_matches(self, searches: Snapshot) -> DataFrame:
        """Return ``(search, n_matches)`` for prepared searches with at least one match."""
        return (
            self.match(searches).groupBy("search").agg(F.count("*").alias("n_matches"))
        )

    @cached_property
    def vocabulary(self) -> Snapshot:
        """Per-term statistics: ``(term, df, n_occurrences, idf)``."""
        return snapshot(
            _aggregate_term_stats(self.counts()).withColumn(
                "idf", weights.idf("df", self.n_documents)
            ),
            n_postings=F.sum("df"),
            n_tokens=F.sum("n_occurrences"),
        )

    @cached_property
    def lengths(self) -> Snapshot:
        """Per-document statistics: ``(doc_id, n_tokens, doc_length, doc_no)``."""
        doc_stats = (
            self.weigh(self.counts())
            .groupBy("doc_id")
            .agg(
                F.sum("tf").alias("n_tokens"),
                F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("doc_length"),
            )
        )
        return snapshot(documents.with_document_number(doc_stats))

    @property
    def n_postings(self) -> int:
        """The number of distinct term-document pairs."""
        return self.vocabulary.totals["n_postings"] or 0

    @property
    def n_tokens(self) -> int:
        """The number of tokens in all documents."""
        return self.vocabulary.totals["n_tokens"] or 0

    def weigh(self, counts: DataFrame) -> DataFrame:
        """Add the vocabulary's columns and ``weight`` to rows that have a ``term`` and ``tf``."""
        joined = join_by_frequency(counts, self.vocabulary, "term", "df")
        return joined.withColumn("weight", F.col("tf") * F.col("idf"))

    def with_lengths(self, matches: DataFrame) -> DataFrame:
        """Add the `lengths` columns, shuffling only the rows for matched documents."""
        if self.lengths.is_small:
            return matches.join(self.lengths.lookup, "doc_id")
        checkpointed = checkpoint(matches)
        doc_ids = snapshot(checkpointed.select("doc_id").distinct())
        doc_lengths = self.lengths.around(doc_ids.rows).rows.join(
            doc_ids.lookup, "doc_id", "left_semi"
        )
        return checkpointed.join(snapshot(doc_lengths).lookup, "doc_id")

    def unit_weights(self, doc_attributes: DataFrame | None = None) -> DataFrame:
        """Return the sparse, L2-normalised TF-IDF matrix.

        Adds ``idf``, ``weight``, ``doc_length`` and ``unit_weight`` to `counts`. If given,
        ``doc_attributes`` restricts the result to its documents and must include ``doc_length``.
        """
        counts = self.counts(
            self.lengths.lookup if doc_attributes is None else doc_attributes
        )
        return self.weigh(counts).withColumn(
            "unit_weight", weights.safe_divide("weight", "doc_length")
        )


class TextIndex(Index):
    """An index backed by tokenized documents.

    Each document is a single row of `texts`, so searches are matched within each partition without
    shuffling the corpus. Jobs that ignore word order can drop the tokens with ``positional=False``.
    """

    def __init__(self, tokenized: DataFrame, positional: bool = True):
        docs_with_counts = documents.with_term_counts(tokenized)
        corpus = snapshot(
            docs_with_counts if positional else docs_with_counts.drop("tokens"),
            bulk=True,
        )
        self.spark = tokenized.sparkSession
        self.texts = corpus.rows
        self.n_documents = corpus.n_rows

    def counts(self, doc_attributes: DataFrame | None = None) -> DataFrame:
        texts = (
            self.texts
            if doc_attributes is None
            else self.texts.join(doc_attributes, "doc_id")
        )
        return documents.explode_term_counts(texts)

    def postings(self) -> DataFrame:
        return documents.postings(self.texts.select("doc_id", "tokens"))

    def candidates(self, anchored: Snapshot) -> DataFrame:
        """Return candidate matches from `find_anchored_candidates`.

        Joins on the rarest word if that yields fewer candidates than there are tokens to hash.
        """
        by_word = anchored.totals["n_candidates"] < self.n_tokens
        return matching.find_anchored_candidates(self.texts, anchored, by_word)

    def match(self, searches: Snapshot) -> DataFrame:
        def get_term_frequency(word: Column) -> Column:
            position = F.array_position("terms", word["term"]).cast("int")
            return F.coalesce(F.get("tfs", position - 1), F.lit(0))

        return matching.filter_matches(self.candidates(searches)).select(
            *searches.rows.columns,
            "doc_id",
            F.transform("words", get_term_frequency).alias("word_tfs")
        )


class PostingsIndex(Index):
    """An index backed by stored postings, with optional precomputed statistics and file pruning."""

    def __init__(
        self,
        postings: DataFrame,
        vocabulary: Snapshot | None = None,
        lengths: Snapshot | None = None,
        postings_lookup: matching.PostingsLookup | None = None,
    ):
        self.spark = postings.sparkSession
        self._postings = postings.select("term", "doc_id", "tf", "positions")
        self._postings_around = postings_lookup or (lambda terms: self._postings)
        if vocabulary is not None:
            self.vocabulary = vocabulary
        if lengths is not None:
            self.lengths = lengths
            self.n_documents = lengths.n_rows

    @cached_property
    def n_documents(self) -> int:
        return self._postings.select("doc_id").distinct().count()

    def counts(self, doc_attributes: DataFrame | None = None) -> DataFrame:
        counts = self._postings.drop("positions")
        return (
            counts if doc_attributes is None else counts.join(doc_attributes, "doc_id")
        )

    def postings(self) -> DataFrame:
        return self._postings

    def match(self, searches: Snapshot) -> DataFrame:
        return matching.match_postings(self._postings_around, searches)

    def count_matches(self, searches: Snapshot) -> DataFrame:
        return matching.count_in_postings(self._postings_around, searches)


def count_vocabulary(tokenized: DataFrame) -> Snapshot:
    """Compute `Index.vocabulary` in a single pass, for jobs that do not need a full index."""
    counts = documents.explode_term_counts(
        documents.with_term_counts(documents.with_sentinel_token(tokenized))
    )
    is_term = F.col("term") != documents.SENTINEL_TOKEN
    term_stats = snapshot(
        _aggregate_term_stats(counts).withColumn("idf", F.lit(0.0)),
        n_documents=F.zeroifnull(F.sum(F.when(~is_term, F.col("df")))),
        n_postings=F.sum(F.when(is_term, F.col("df"))),
        n_tokens=F.sum(F.when(is_term, F.col("n_occurrences"))),
    )
    idf = weights.idf("df", term_stats.totals["n_documents"])
    terms = term_stats.rows.filter(is_term).withColumn("idf", idf)
    return replace(term_stats, rows=terms, n_rows=max(term_stats.n_rows - 1, 0))


def _aggregate_term_stats(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("n_occurrences")
    )
