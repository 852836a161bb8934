"""Parquet writes that report what they wrote."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vendora.scratch import COMPRESSION


def write_counted(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as Parquet to ``path`` and return the number of rows written.

    The rows are counted by the write itself (an observed metric), not by a
    second pass over the data.
    """
    observation = Observation(f"rows-{uuid.uuid4().hex}")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path, compression=COMPRESSION)
    return int(observation.get.get("rows", 0) or 0)
