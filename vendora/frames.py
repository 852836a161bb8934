"""Small literal tables built inside Spark.

Reports about a load (rows written per table, ingest outcomes) are a few
rows known to the driver.  ``spark.createDataFrame`` on a Python list would
ship them through Python worker processes; here they become literal
expressions planned entirely on the JVM side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal_rows(spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType | str) -> DataFrame:
    """A DataFrame holding ``rows`` (tuples in schema order) with the given schema."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(row, schema.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
