"""Declared schemas of the extract's tables and readers that bind columns by name.

Every reader declares its ``StructType`` so nothing is inferred, and can attach the row's
file position (``_file``, ``_row``). Several lookups are defined as "the first row in file
order"; carrying the position lets those reductions run as ordinary aggregates instead of
relying on physical row order.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casestream.sources.delimited import read_delimited

L, I, S, D, FL = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.FloatType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patient": _schema(("e_patid", L), ("e_pracid", L), ("gender", I), ("yob", I)),
    "practice": _schema(("e_pracid", S), ("region", I)),
    "case_list": _schema(
        ("epatid", L), ("pancreas", I), ("liver", I), ("stomach", I), ("oesophagus", I),
        ("bowel", I), ("lung", I), ("cancerdate", S), ("ageatindex", D), ("gender", S),
        ("ethnicity", S), ("smokingstatus", S), ("imd", L),
    ),
    "registry": _schema(("epatid", L), ("site", S), ("cancerdate", T.TimestampNTZType())),
    "hes_patient": _schema(("e_patid", L), ("gen_ethnicity", S)),
    "observation": _schema(
        ("obsid", L), ("e_patid", L), ("e_pracid", L), ("obsdate", S), ("enterdate", S),
        ("medcodeid", S), ("value", D), ("numunitid", L),
    ),
    "drug_issue": _schema(
        ("issueid", L), ("e_patid", L), ("e_pracid", L), ("issuedate", S), ("enterdate", S),
        ("prodcodeid", S), ("quantity", D), ("duration", L),
    ),
    "medical_dictionary": _schema(
        ("medcodeid", S), ("cleansedreadcode", S), ("originalreadcode", S),
        ("snomedctconceptid", S), ("term", S),
    ),
    "codelist": _schema(("medicalterm", S), ("medcodes", S), ("readcodelist", S), ("medcodes2", S)),
    "ethnicity_code": _schema(("medcodeid", S), ("ethnicity", S)),
    "product_dictionary": _schema(
        ("prodcodeid", S), ("drugsubstancename", S), ("productname", S), ("bnfchapter", S),
    ),
    "cleaning_rule": _schema(
        ("identifiertype", S), ("identifier", S), ("unitid", L), ("unitname", S),
        ("targetunit", S), ("conversionfactor", FL), ("conversionbias", FL),
        ("validmin", FL), ("validmax", FL),
    ),
    "units": _schema(("unitid", L), ("unitname", S)),
    "term_label": _schema(("code", S), ("term", S)),
    "concept_crosswalk": _schema(
        ("referencedcomponentid", S), ("active", I), ("mapgroup", I), ("mappriority", I), ("maptarget", S),
    ),
}

ORDER_COLS = ("_file", "_row")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, with_position: bool = False) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder of files) with its declared schema.

    With ``with_position`` the frame also carries ``_file`` and ``_row``: ordering by them is
    file order, files taken in name order.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if with_position:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
    return df


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A table that a study does without: its columns and positions, and no rows."""
    return spark.createDataFrame([], T.StructType([*SCHEMAS[name], T.StructField("_file", S), T.StructField("_row", L)]))


class Tables:
    """The extract's tables under one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str, with_position: bool = False) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, with_position)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name, with_position=True)
        raise AttributeError(name)


class TextTables(Tables):
    """Tables of which some exist only as tab-separated files, in ``<text_dir>/<table>/``.

    Such a table is converted to Parquet in ``converted_dir`` when it is first read, with each row's
    position in the text files, since a study reads it several times.
    """

    def __init__(self, spark: SparkSession, data_dir: str, text_dir: str, converted_dir: str, names: Collection[str]):
        super().__init__(spark, data_dir)
        self.text_dir, self.converted_dir, self.names = text_dir, converted_dir, names
        self.converted: dict[str, DataFrame] = {}

    def read(self, name: str, with_position: bool = False) -> DataFrame:
        if name not in self.names:
            return super().read(name, with_position)
        if name not in self.converted:
            path = posixpath.join(self.converted_dir, name)
            rows = read_delimited(self.spark, posixpath.join(self.text_dir, name), SCHEMAS[name], with_position=True)
            rows.write.parquet(path)
            self.converted[name] = self.spark.read.schema(rows.schema).parquet(path)
        return self.converted[name] if with_position else self.converted[name].drop(*ORDER_COLS)
