"""Ingest of statistics-package (Stata ``.dta``) files into Parquet.

A ``.dta`` file cannot be split, so each file is read whole by one task: the files are
listed with Spark's ``binaryFile`` source (one row per file) and decoded with pandas inside
``mapInPandas``. Output columns are bound by name to a declared schema; columns the file
lacks become null. ``binaryFile`` caps a single file at 2 GB.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATA_SCHEMAS: dict[str, T.StructType] = {
    "registry": T.StructType(
        [
            T.StructField("epatid", T.LongType()),
            T.StructField("site", T.StringType()),
            T.StructField("cancerdate", T.TimestampNTZType()),
        ]
    ),
    "demographics": T.StructType(
        [
            T.StructField("epatid", T.LongType()),
            T.StructField("e_pracid", T.LongType()),
            T.StructField("gender", T.IntegerType()),
            T.StructField("dobdate", T.TimestampNTZType()),
        ]
    ),
    "ethnicity_code": T.StructType(
        [T.StructField("medcodeid", T.StringType()), T.StructField("ethnicity", T.StringType())]
    ),
}


def read_stata(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of every ``.dta`` file under ``path`` (a file, folder or glob) bound to ``schema``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.dta").load(path).select("content")

    # Defined here so the decoder ships to Python workers whole, with nothing to import.
    def _coerce(frame: pd.DataFrame, schema: T.StructType) -> pd.DataFrame:
        lower = {c.lower(): c for c in frame.columns}
        out = {}
        for f in schema.fields:
            src = lower.get(f.name.lower())
            col = frame[src] if src is not None else pd.Series([None] * len(frame), dtype="object")
            if isinstance(f.dataType, T.StringType):
                col = col.astype("object").where(col.notna(), None).map(lambda v: None if v is None else str(v))
            elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
                col = pd.to_numeric(col, errors="coerce").astype("Int64")
            elif isinstance(f.dataType, T.TimestampNTZType):
                col = pd.to_datetime(col, errors="coerce")
            out[f.name] = col
        return pd.DataFrame(out)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                yield _coerce(pd.read_stata(io.BytesIO(content), convert_categoricals=False), schema)

    return files.mapInPandas(decode, schema)


def ingest_stata(spark: SparkSession, path: str, name: str, output: str) -> DataFrame:
    """Convert the ``name`` table's ``.dta`` files under ``path`` to Parquet at ``output``."""
    read_stata(spark, path, STATA_SCHEMAS[name]).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
