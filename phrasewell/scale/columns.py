"""Add columns without re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each exactly once per row.

    The optimizer inlines regular column expressions into downstream filters and array lambdas,
    which could tokenize the same text several times or even once per token. Generator outputs are
    never inlined, so the columns are produced by a single-row generator.
    """
    computed_struct = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    replaced_cols = [rows[name] for name in rows.columns if name in columns]
    result = rows.select("*", F.inline(F.array(computed_struct)))
    return result.drop(*replaced_cols) if replaced_cols else result
