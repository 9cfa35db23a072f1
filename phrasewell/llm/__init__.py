"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library depends on this package. In addition to the core dependencies, it
requires regex, xxhash, tokenizers and sentencepiece. See `phrasewell.llm.corpus` for the guarantees
that all operators make about ids and column names.
"""
