"""DataFrame transformations for indexing, search and analysis."""
