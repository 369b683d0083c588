"""Helpers for transferring small datasets between Spark and the Python driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_LOCAL_BYTES = "spark.gradeloom.maxLocalBytes"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it requires no Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the JSON-serialized size of ``df`` is within the limit for collecting or broadcasting."""
    max_bytes = int(df.sparkSession.conf.get(MAX_LOCAL_BYTES, str(64 * 2**20)))
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= max_bytes
