"""Reference TF-IDF implementation in Python and NumPy, for testing jobs with no SQL equivalent."""

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq


def read_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"\w+", (text or "").lower())


def ngrams(tokens: list[str], n: int) -> list[str]:
    return [" ".join(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


class DenseCorpus:
    """A corpus as a dense document-term matrix, with L2-normalized TF-IDF rows in ``units``."""

    def __init__(self, texts: dict[str, str | None]):
        eligible = (name for name in texts if name.endswith(".txt") and "/" not in name)
        self.tokens = {
            name: doc_tokens
            for name in eligible
            if (doc_tokens := tokenize(texts[name]))
        }
        self.names = sorted(self.tokens)
        self.terms = sorted(
            {term for tokens in self.tokens.values() for term in tokens}
        )
        self.row = {name: row for row, name in enumerate(self.names)}
        self.column = {term: column for column, term in enumerate(self.terms)}
        counts = np.array([self.count(self.tokens[name]) for name in self.names])
        self.idf = np.log10(len(self.names) / (counts > 0).sum(axis=0))
        self.lengths = np.linalg.norm(counts * self.idf, axis=1)
        self.units = (
            counts * self.idf / np.where(self.lengths > 0, self.lengths, 1)[:, None]
        )

    @classmethod
    def read(cls, data_dir) -> "DenseCorpus":
        files = read_rows(data_dir, "corpus_files")
        return cls({file["file_name"]: file["file_text"] for file in files})

    def count(self, tokens: list[str]) -> np.ndarray:
        counts = np.zeros(len(self.terms))
        for term, count in Counter(tokens).items():
            if term in self.column:
                counts[self.column[term]] = count
        return counts

    def cosines(self, query_text: str) -> np.ndarray:
        """Return each document's cosine similarity to a free-text query."""
        counts = self.count(tokenize(query_text))
        term_indices = np.flatnonzero(counts)
        weights = (1 + np.log10(counts[term_indices])) * self.idf[term_indices]
        return self.units[:, term_indices] @ weights / (np.linalg.norm(weights) or 1)
