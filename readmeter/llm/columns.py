"""Column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_count, xxhash64

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def is_held_out(id_col: str, n_folds: int) -> Column:
    """Return whether a document is in the one fold of ``n_folds`` held out from training. Null IDs always are."""
    return coalesce(crc32(col(id_col).cast("string")) % n_folds == 0, lit(True))


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that also distinguishes documents with duplicate or null IDs."""
    return xxhash64("doc_id", "text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
