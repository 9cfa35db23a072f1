"""Helpers for reading an operator's input DataFrame and attaching results to its rows.

An operator takes the names of the id and text columns and preserves all other columns, regardless
of their names. An added column replaces any existing column of the same name. Ids are integers and
may be duplicated or null: results are keyed by the id and a hash of the text, and null ids sort
last.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell import session

KEY_COLUMNS = ["doc", "variant"]
NULL_ID_SENTINEL = 2**63 - 1


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if the name contains dots or backticks."""
    return F.col(_quote_identifier(name))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_col(name), F.lit("")))


def bytes_or_empty(name: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return F.coalesce(quoted_col(name).cast("binary"), F.lit(b""))


def select_with_key(
    docs: DataFrame, id_col: str, text_col: str, **columns: Column
) -> DataFrame:
    """Select each row's `KEY_COLUMNS`, followed by ``columns``."""
    session.prepare(docs.sparkSession)
    return docs.select(
        F.coalesce(quoted_col(id_col).cast("long"), F.lit(NULL_ID_SENTINEL)).alias(
            "doc"
        ),
        F.xxhash64(quoted_col(text_col)).alias("variant"),
        *(column.alias(name) for name, column in columns.items()),
    )


def row_struct() -> Column:
    """Pack all input columns into a struct to avoid column name collisions."""
    return F.struct("*")


def drop_struct_field(row: Column, name: str) -> Column:
    """Drop one field from a `row_struct`."""
    return row.dropFields(_quote_identifier(name))


def unpack_row_struct(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Expand the `row_struct` named ``row`` into columns, adding or replacing ``columns``."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(_quote_identifier(name), column)
    return rows.select(row.alias("row")).select("row.*")


def with_derived_columns(
    docs: DataFrame, function: Callable[[Column], Column], source: Column
) -> DataFrame:
    """Add or replace a column for each field of the struct returned by ``function(source)``."""
    session.prepare(docs.sparkSession)
    packed_df = docs.select(row_struct().alias("row"), function(source).alias("found"))
    field_names = packed_df.schema["found"].dataType.names
    return unpack_row_struct(
        packed_df, **{name: F.col("found")[name] for name in field_names}
    )
