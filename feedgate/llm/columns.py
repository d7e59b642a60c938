"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_count, replace

# Word delimiters: the same ASCII whitespace characters that ``bytes.split`` uses.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def null_to_empty(text: Column | str) -> Column:
    """Replace null ``text`` with an empty string."""
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode ``text`` as UTF-8. Return empty bytes for null."""
    return null_to_empty(text).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, delimited by ``WHITE_SPACE``. Return 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def remove_white_space(text: Column | str) -> Column:
    """Remove all ``WHITE_SPACE`` characters from ``text``. Return an empty string for null."""
    result = null_to_empty(text)
    for character in WHITE_SPACE:
        result = replace(result, lit(character), lit(""))
    return result


def assign_fold(identifier: Column | str, num_folds: int) -> Column:
    """Assign each row to one of ``num_folds`` folds by the CRC-32 of its id, so other tools can reproduce the split."""
    return crc32(encode_utf8(as_column(identifier).cast("string"))) % num_folds


def with_working_columns(docs: DataFrame, **working_columns: Column | str) -> DataFrame:
    """Add ``working_columns`` and rename the input columns by position to avoid collisions with an operator's columns."""
    input_aliases = (f"given_{index}" for index in range(len(docs.columns)))
    return docs.select("*", *working_columns.values()).toDF(
        *input_aliases, *working_columns
    )


def restore_input_columns(
    df: DataFrame, docs: DataFrame, *result_columns: str
) -> DataFrame:
    """Undo :func:`with_working_columns`, keeping ``result_columns``, which replace input columns of the same name."""
    input_columns = [
        col(f"given_{index}").alias(name)
        for index, name in enumerate(docs.columns)
        if name.lower() not in result_columns
    ]
    return df.select(*input_columns, *result_columns)
