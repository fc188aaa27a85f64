"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses ``lower``, which is much faster than ``translate``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count() -> Column:
    return F.regexp_count(document_text(), F.lit(WORD_PATTERN)).cast("bigint")


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Expand the :func:`pack_row` struct and append ``added_cols``, which replace any fields of the same name."""
    original_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    )
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in original_cols),
        *added_cols
    )
