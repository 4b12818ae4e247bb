"""Text cleaning and word splitting helpers shared by the corpus operators."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# In Spark regexes, whitespace matches only the space and ASCII characters 9 to 13.
WORD_PATTERN = r"\S+"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase each text, pad it with spaces and collapse each run of non-letters to one space."""
    space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    return pc.replace_substring_regex(padded, r"[^\pL\pM]{2,}|[^\pL\pM ]", " ")
