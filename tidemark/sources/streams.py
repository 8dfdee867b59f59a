"""Stream sources: raw text lines stamped on arrival, and literal rows.

``line_stream`` reads text files dropped into a folder as an unbounded stream
of lines (the replayable form of a socket feed) and stamps each line with
the ingestion time.  ``stamp_arrival`` adds that stamp to any stream; Spark
gives every row of a micro-batch the same ``current_timestamp()``.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stamp_arrival(df: DataFrame, name: str = "arrival_ts") -> DataFrame:
    """Add the ingestion time (one value per micro-batch or batch query)."""
    return df.withColumn(name, F.current_timestamp())


def line_stream(spark: SparkSession, folder: str, *,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files arriving in ``folder``, with their file and arrival time."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(folder).select(F.col("value").alias("line"),
                                       F.input_file_name().alias("file_name"))
    return stamp_arrival(lines)


def literal_rows(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType | str,
                 order: str = "seq") -> DataFrame:
    """Rows given in code, numbered 1, 2, ... in the given order (column ``order``)."""
    data = [(i + 1, *r) for i, r in enumerate(rows)]
    base = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    full = T.StructType([T.StructField(order, T.LongType(), False), *base.fields])
    return spark.createDataFrame(data, full)
