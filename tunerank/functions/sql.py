"""Helpers for building expressions as SQL strings."""

import json
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_expressions(expressions: Iterable[str]) -> list[Column]:
    return [F.expr(expression) for expression in expressions]


def array_literal_sql(values: Iterable[float], element_type: str = "double") -> str:
    """Build the SQL for a constant array.

    A single JSON string is much cheaper to plan than many literals. Arrays are also not inlined by codegen,
    so plans that differ only in these values reuse the same generated code.
    """
    return f"from_json('{json.dumps(list(values))}', 'array<{element_type}>')"


def bucket_index_sql(edges: Sequence[float], value: str) -> str:
    """Build SQL that counts the ascending bin edges below a value by binary search. Null and NaN exceed all edges."""
    if not len(edges):
        return "0"
    strides = ", ".join(
        str(2**power) for power in reversed(range(len(edges).bit_length()))
    )
    overshoot_sql = f"below + stride > {len(edges)} OR {value} <= get({array_literal_sql(edges)}, below + stride - 1)"
    return f"aggregate(array({strides}), 0, (below, stride) -> IF({overshoot_sql}, below, below + stride))"


def table_lookup_sql(table: np.ndarray, index_exprs: Sequence[str]) -> str:
    """Build SQL that looks up a value in a constant N-dimensional array, given one index expression per axis."""
    flat_index = "0"
    for axis_size, index_expr in zip(table.shape, index_exprs):
        flat_index = f"({flat_index}) * {axis_size} + {index_expr}"
    return f"{array_literal_sql(table.ravel().tolist())}[{flat_index}]"
