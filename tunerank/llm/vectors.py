"""Column functions for embedding vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether the vector is non-null and all its components are finite. The result is never null."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize a vector to a sparse map of index to ``floor(scale * x)``, omitting zeros. Invalid vectors give null."""
    entries = F.transform(
        vector,
        lambda x, i: F.struct(i, F.floor(x.cast("double") * scale).alias("weight")),
    )
    return F.when(
        is_valid_vector(vector),
        F.map_from_entries(F.filter(entries, lambda entry: entry["weight"] != 0)),
    )
