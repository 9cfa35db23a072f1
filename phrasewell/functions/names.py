"""Column expressions for file names, report labels and document sort order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from phrasewell.functions import ColumnOrName, as_column

# The suffix of indexed files, and the prefix of their labels.
TEXT_SUFFIX = ".txt"
LABEL_PREFIX = "doc"


def is_indexable(file_name: ColumnOrName) -> Column:
    """Check whether a relative path is a top-level text file. The suffix is case-sensitive."""
    name = as_column(file_name)
    return name.endswith(TEXT_SUFFIX) & ~name.contains("/")


def label(doc_id: ColumnOrName) -> Column:
    """Return a document's display label: both ``7.txt`` and the id 7 become ``doc7``."""
    name = as_column(doc_id).cast("string")
    return F.concat(F.lit(LABEL_PREFIX), F.replace(name, F.lit(TEXT_SUFFIX)))


def document_number(doc_id: ColumnOrName) -> Column:
    """Parse the number from a document's label, or return null if it is not purely numeric."""
    digits = F.replace(label(doc_id), F.lit(LABEL_PREFIX))
    return F.when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("long"))


def document_sort_keys() -> list[Column]:
    """Return sort keys on ``doc_no`` and ``doc_id``: doc2 before doc10, unnumbered ones last."""
    return [F.asc_nulls_last("doc_no"), F.asc("doc_id")]
