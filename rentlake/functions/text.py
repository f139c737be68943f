"""Text normalization that handles all Unicode whitespace, including non-breaking spaces."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property; `(?U)\s` matches the same ones in Spark's regexes.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Strip the text and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def normalize_text(text: Column | str) -> Column:
    """Strip and lowercase the text. Used to compare addresses across sites."""
    return F.lower(strip_text(text))


def fold_text(text: Column | str) -> Column:
    """Lowercase the text, remove accents and collapse whitespace."""
    decomposed = F.arrow_udf(_normalize_nfd, "string")(text)
    return collapse_whitespace(F.lower(F.regexp_replace(decomposed, r"\p{M}", "")))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or whitespace-only, or null for null input."""
    return strip_text(text) == ""


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def outline(text: Column | str) -> Column:
    """Mask runs of words as 'a' and runs of digits as '9', and remove whitespace: 'Rua B, 12' becomes 'a,9'."""
    masked_words = F.regexp_replace(text, r"(?U)[\p{L}\p{M}][\p{L}\p{M}\s]*", "a")
    return F.regexp_replace(
        F.regexp_replace(masked_words, r"\p{Nd}+", "9"), r"(?U)\s+", ""
    )


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams (three consecutive code points)."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(...))."), 1))


def _normalize_nfd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFD")
