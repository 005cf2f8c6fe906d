"""What the vector operators share: which embeddings take part, and reading them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(embeddings: DataFrame) -> list[tuple[DataFrame, int, int]]:
    """For each length of vectors: ``vec_id`` and ``embedding`` of those that can be compared, their number and the length.

    NULL and zero vectors, and those with NULL or non-finite components, take
    no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    good = embeddings.select("vec_id", "embedding").where(finite & F.exists("embedding", lambda x: x != 0))
    sizes = good.groupBy(F.size("embedding").alias("length")).count().orderBy("length").collect()
    return [(good.where(F.size("embedding") == r.length), r["count"], r.length) for r in sizes]


def matrix(column: pa.ListArray, length: int) -> np.ndarray:
    """Embeddings of one length as the rows of a double precision matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length).astype(np.float64)
