"""Text tokenization for search."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens without stemming or stop-word removal. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )
