"""Phrase search, TF-IDF weighting and search analytics on Spark."""

from phrasewell.operators.documents import tokenize, tokenize_files
from phrasewell.operators.index import Index, PostingsIndex, TextIndex
from phrasewell.operators.pages import first_pages
from phrasewell.operators.search import (
    BadQuery,
    explain_scores,
    search_one,
    search_table,
    search_texts,
)
from phrasewell.session import create_session
from phrasewell.sources.index_store import IndexStore
from phrasewell.sources.text_folder import read_text_folder

__all__ = [
    "BadQuery",
    "Index",
    "IndexStore",
    "PostingsIndex",
    "TextIndex",
    "create_session",
    "explain_scores",
    "first_pages",
    "read_text_folder",
    "search_one",
    "search_table",
    "search_texts",
    "tokenize",
    "tokenize_files",
]
