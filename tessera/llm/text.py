"""Words of a text and keys of rows as columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"

#: ASCII other than letters and digits.
PUNCTUATION = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column, separators: str = SPACE) -> Column:
    """The parts of ``text`` between runs of ``separators``, without empty ones; null for null.

    Splitting takes time in proportion to the text; ``regexp_extract_all`` and
    ``regexp_count`` copy the whole text for every match.
    """
    return F.array_remove(F.split(text, separators), "")


def word_count(text: Column, separators: str = SPACE) -> Column:
    """The number of words as a long; 0 for null."""
    return F.when(text.isNull(), 0).otherwise(F.size(words(text, separators))).cast("long")


def row_key(docs: DataFrame) -> Column:
    """A string for each row of ``docs`` that only rows equal in all columns share; never null.

    Keys tell rows apart whose ``doc_id`` is missing or the same. Whole numbers
    from 0 on sort by value; rows without an id come last.
    """
    name = F.col("doc_id").cast("string")
    content = F.hex(F.xxhash64(*docs.columns, *map(F.isnull, docs.columns)))
    return F.concat_ws(" ", F.coalesce(F.concat(F.lpad(F.length(name).cast("string"), 9, "0"), F.lit(" "), name), F.lit("~")), content)
