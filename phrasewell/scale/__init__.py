"""DataFrame utilities for handling large datasets and skewed keys."""
