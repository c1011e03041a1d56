"""Raw delimited text files (tab-separated extract files, lookup CSVs) read by column name.

Spark's CSV reader binds columns by position, using one header for all files. Extract files
can differ in column order, and their id column can have different names, so the files are
grouped by header first: each group is read with its own header, its columns renamed to the
declared names, cast leniently (``try_cast``: unreadable values become null), and the groups
are stacked by name. Finding the headers reads only the first line of each file.

Text files have no row numbers. A row's position is the start of its block in the file, then its
place among the rows of that block, which one task reads in order.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: First lines that are read at the same time.
READERS = 16
#: Empty fields are null, a quoted nothing is empty text, and quotes inside quotes are doubled. The parser
#: puts ``nullValue`` in empty fields, so it must differ from empty text.
FORMAT = {"escape": '"', "nullValue": "\0", "emptyValue": "", "multiLine": "false"}


def list_files(spark: SparkSession, path: str, glob: str) -> list[str]:
    """Paths of the files matching ``glob`` under ``path`` (contents are not read)."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path")
    return sorted(r.path for r in listing.collect())


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, compressed or not, without a byte-order mark."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        return (jvm.java.io.BufferedReader(text).readLine() or "").lstrip("\ufeff")
    finally:
        stream.close()


def names_in(line: str, sep: str) -> tuple[str, ...]:
    """The trimmed column names of a header line."""
    return tuple(name.strip() for name in next(csv.reader([line], delimiter=sep), []))


def file_header(spark: SparkSession, path: str, sep: str) -> tuple[str, ...]:
    """The column names on the first line of ``path``, or of the first file in it."""
    first = spark.read.text(path).limit(1).collect()
    return names_in(first[0].value.lstrip("\ufeff"), sep) if first else ()


def _find(header: Sequence[str], names: Sequence[str]) -> str | None:
    """The header's own spelling of the first of ``names`` that it has, whatever their case."""
    spelled = {name.lower(): name for name in reversed(header)}
    return next((spelled[name.lower()] for name in names if name.lower() in spelled), None)


def files_by_header(
    spark: SparkSession, path: str, schema: T.StructType, sep: str, glob: str,
    aliases: dict[str, Sequence[str]] | None, skip_unidentified: bool,
) -> list[tuple[str, list[str], list[int | None]]]:
    """Files grouped by header line: the line, the files, and where each column of ``schema`` stands in it.

    Files without the first column of the schema, its id, are an error that names them, unless
    they are to be skipped.
    """
    files = list_files(spark, path, glob)
    with ThreadPoolExecutor(READERS) as pool:
        lines = list(pool.map(lambda file: first_line(spark, file), files))
    groups: dict[str, list[str]] = defaultdict(list)
    for line, file in zip(lines, files):
        groups[line].append(file)
    found, unidentified = [], []
    for line, members in sorted(groups.items()):
        header = names_in(line, sep)
        present = [_find(header, [f.name, *(aliases or {}).get(f.name, ())]) for f in schema.fields]
        if present[0] is None:
            unidentified += members
        else:
            found.append((line, members, [None if name is None else header.index(name) for name in present]))
    if unidentified and not skip_unidentified:
        raise ValueError(f"No column {schema.fields[0].name!r} in: {', '.join(unidentified)}")
    return found


def _bound(schema: T.StructType, places: list[int | None], field: str = "_c{}") -> list[Column]:
    """The schema's columns, cast from the text fields in which they stand."""
    return [
        F.lit(None).cast(f.dataType).alias(f.name) if place is None
        else F.col(field.format(place)).try_cast(f.dataType).alias(f.name)
        for f, place in zip(schema.fields, places)
    ]


def _texts(n: int) -> T.StructType:
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(n)])


def _stacked(spark: SparkSession, frames: list[DataFrame], schema: T.StructType) -> DataFrame:
    out = frames[0] if frames else spark.createDataFrame([], schema)
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


POSITION = T.StructType([
    T.StructField("_file", T.StringType()),
    T.StructField("_row", T.StructType([T.StructField("block", T.LongType()), T.StructField("place", T.LongType())])),
])


def _position() -> list[Column]:
    row = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"))
    return [F.col("_metadata.file_path").alias("_file"), row.alias("_row")]


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = "\t",
    glob: str = "*.txt",
    aliases: dict[str, Sequence[str]] | None = None,
    skip_unidentified: bool = False,
    with_position: bool = False,
) -> DataFrame:
    """Files under ``path`` bound to ``schema`` by column name, whatever their column order.

    ``aliases`` maps a declared column to other header names that may stand in for it, in
    priority order (the declared name itself comes first). Names match whatever their case. A
    file lacking a column gives nulls; files lacking the first column of the schema (its id)
    are an error that names them, unless ``skip_unidentified``. Values are cast with ``try_cast``.
    With ``with_position``, ``_file`` and ``_row`` order the rows as the files hold them.
    """
    frames = []
    for line, files, places in files_by_header(spark, path, schema, sep, glob, aliases, skip_unidentified):
        rows = spark.read.schema(_texts(len(names_in(line, sep)))).options(sep=sep, header=True, **FORMAT).csv(files)
        frames.append(rows.select(*_bound(schema, places), *(_position() if with_position else [])))
    return _stacked(spark, frames, T.StructType(schema.fields + POSITION.fields) if with_position else schema)


def read_with_damage(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t", glob: str = "*.txt",
    aliases: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """All lines of the files but their headers, bound as by ``read_delimited``; damaged ones say why.

    A line is damaged if it has too few or too many fields for its file's header, or text in a
    number's place. Then ``reason``, ``file`` and ``line`` are set and every column is null but the
    id, which is the line's first field if the header starts with it and it can be read.
    """
    frames = []
    for header, files, places in files_by_header(spark, path, schema, sep, glob, aliases, False):
        n = len(names_in(header, sep))
        line = F.when(F.startswith("value", F.lit("\ufeff")), F.expr("substr(value, 2)")).otherwise(F.col("value"))
        lines = spark.read.text(files).select(line.alias("line"), F.col("_metadata.file_path").alias("file"))
        # quoted fields may hold separators
        bare = F.when(F.contains("line", F.lit('"')), F.regexp_replace("line", '"[^"]*"', "")).otherwise(F.col("line"))
        fields = F.length(bare) - F.length(F.replace(bare, F.lit(sep), F.lit(""))) + 1
        ddl = ", ".join(f"_c{i} string" for i in range(n))
        parsed = lines.where((F.col("line") != header) & (F.col("line") != "")).select(
            "*", fields.alias("fields"), F.from_csv("line", ddl, {"sep": sep, **FORMAT}).alias("raw"))
        numbers = [
            F.col(f"raw._c{place}").isNotNull() & F.col(f"raw._c{place}").try_cast(f.dataType).isNull()
            for f, place in zip(schema.fields, places) if place is not None and not isinstance(f.dataType, T.StringType)
        ]
        unreadable = F.lit(False)
        for wrong in numbers:
            unreadable |= wrong
        reason = (
            F.when(F.col("fields") < n, "too few fields").when(F.col("fields") > n, "too many fields").when(unreadable, "not a number")
        )
        bound = parsed.select(*_bound(schema, places, "raw._c{}"), reason.alias("reason"), "file", "line")
        sound = F.col("reason").isNull()
        first = [F.col(schema.fields[0].name)] if places[0] == 0 else [F.when(sound, F.col(schema.fields[0].name)).alias(schema.fields[0].name)]
        rest = [F.when(sound, F.col(f.name)).alias(f.name) for f in schema.fields[1:]]
        frames.append(bound.select(*first, *rest, "reason", *[F.when(~sound, F.col(c)).alias(c) for c in ("file", "line")]))
    extra = [T.StructField(name, T.StringType()) for name in ("reason", "file", "line")]
    return _stacked(spark, frames, T.StructType(schema.fields + extra))


def read_lookup_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A lookup CSV (quoted fields may span lines; blank lines skipped; header names trimmed)."""
    header = file_header(spark, path, ",")
    raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    raw = raw.toDF(*header)
    cols = []
    for field in schema.fields:
        if present := _find(header, [field.name]):
            cols.append(F.expr(f"try_cast(`{present}` AS {field.dataType.simpleString()})").alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)
