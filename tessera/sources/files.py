"""Text, CSV, JSON and Parquet sources and sinks.

Output paths and save modes are always parameters; the default mode is
``errorifexists`` so that a job never silently replaces earlier output.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.geometry import make_point

LINE_SEP = "\n"

#: Stands for null in files with escaped texts.
NULL_MARK = "\\N"

#: Reader and writer options of delimited files with escaped texts.
ESCAPED = {"header": True, "quote": '"', "escape": '"', "nullValue": NULL_MARK}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def filesystem(path: str):
    """The ``pyarrow`` file system of a path or URI, and the path within it; ``s3a`` is the Hadoop name of S3."""
    import pyarrow.fs as pafs

    if "://" in path:
        return pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))
    return pafs.LocalFileSystem(), os.path.abspath(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``line``) of a file or folder.

    Only ``\\n`` ends a line, so a ``\\r`` before it stays part of the line, as
    stored. Spark splits files into byte ranges; a range owns the lines that
    start inside it, so every line is read exactly once.
    """
    return spark.read.option("lineSep", LINE_SEP).text(path).withColumnRenamed("value", "line")


def _each_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to its string columns."""
    return df.select(*(change(df[f"`{name}`"]).alias(name) if kind == "string" else df[f"`{name}`"] for name, kind in df.dtypes))


def escape_breaks(text: Column) -> Column:
    """``text`` on one line: a line break becomes ``\\n`` or ``\\r``, and a backslash two."""
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape_breaks(text: Column) -> Column:
    """Undo :func:`escape_breaks` exactly."""
    parts = F.transform(F.split(text, r"\\\\", -1), lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.when(F.contains(text, F.lit("\\")), F.array_join(parts, "\\")).otherwise(text)


def unescape_texts(df: DataFrame) -> DataFrame:
    """Rows of a delimited file, read with the options ``ESCAPED``, with their texts as they were written."""
    return _each_text(df, unescape_breaks)


def _read_delimited(spark: SparkSession, path: str, schema: StructType | str | None, infer: bool, escaped: bool, **options) -> DataFrame:
    reader = spark.read.options(header=True, **options)
    if escaped:
        reader = reader.options(**ESCAPED)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", infer)
    return unescape_texts(reader.csv(path)) if escaped else reader.csv(path)


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer: bool = False,
    quote: str = "",
    escaped: bool = False,
) -> DataFrame:
    """Tab-separated file with a header.

    Quoting is off by default, so a stray ``"`` never shifts fields; pass
    ``quote='"'`` for files written with quoting. ``escaped`` reads what
    :func:`write_csv` wrote with escaped texts.
    """
    return _read_delimited(spark, path, schema, infer, escaped, sep="\t", quote=quote, **({"escape": quote} if quote else {}))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer: bool = False,
    escaped: bool = False,
) -> DataFrame:
    """CSV with a header. A declared schema avoids the extra inference pass.

    ``escaped`` reads what :func:`write_csv` wrote with escaped texts.
    """
    return _read_delimited(spark, path, schema, infer, escaped, escape='"')


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON Lines; pass a schema to skip inference and to get nested types exactly."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


_SUFFIX_FORMATS = {".json": "json", ".jsonl": "json", ".parquet": "parquet"}


def read_by_extension(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON Lines for ``.json``, Parquet for ``.parquet``; any other suffix is an error."""
    suffix = os.path.splitext(path.rstrip("/"))[1].lower()
    fmt = _SUFFIX_FORMATS.get(suffix)
    if fmt is None:
        raise ValueError(f"cannot tell the format of {path!r}: expected a .json or .parquet suffix")
    reader = spark.read.format(fmt)
    if schema is not None and fmt == "json":
        reader = reader.schema(schema)
    return reader.load(path)


def read_points(
    spark: SparkSession, path: str, x: str, y: str, sep: str = "\t", schema: StructType | str | None = None, escaped: bool = False
) -> DataFrame:
    """A delimited file with a header, plus a ``point`` column built from two of its columns."""
    rows = _read_delimited(spark, path, schema, False, escaped, sep=sep, quote="" if sep == "\t" else '"', escape='"')
    return rows.withColumn("point", make_point(F.col(x), F.col(y)))


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table that grows by appends; without rows as long as nothing was written to it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def int_range(spark: SparkSession, lo: int, hi: int, name: str = "n") -> DataFrame:
    """The integers lo..hi, both included."""
    return spark.range(lo, hi + 1).withColumnRenamed("id", name)


def _check_mode(mode: str) -> str:
    if mode not in {"error", "errorifexists", "overwrite", "append", "ignore"}:
        raise ValueError(f"unknown save mode {mode!r}")
    return mode


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists", sep: str = "\t") -> None:
    """Text lines without a header. One string column is written as is; several
    columns are joined with ``sep`` and a null field is written empty."""
    if len(df.columns) == 1 and dict(df.dtypes)[df.columns[0]] == "string":
        out = df
    else:
        out = df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]))
    out.write.mode(_check_mode(mode)).option("lineSep", LINE_SEP).text(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(_check_mode(mode)).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(_check_mode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = True, mode: str = "errorifexists", sep: str = ",", escaped: bool = False) -> None:
    """CSV with a header; a quote inside a value is doubled, as ``read_csv`` expects, and outer spaces are kept.

    ``escaped`` writes line breaks within texts and null as escapes, so that
    every row is one line, files can be split, and any text comes back from
    ``read_csv`` or ``read_tsv`` as it was.

    ``single_file`` gathers the rows into one part file,
    so use it only for results of bounded size (reports, per-key totals); the
    stages before the last one stay parallel."""
    out = df.repartition(1) if single_file else df
    options = {"header": True, "escape": '"', "sep": sep, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    if escaped:
        out, options = _each_text(out, escape_breaks), options | ESCAPED | {"quoteAll": True}
    out.write.mode(_check_mode(mode)).options(**options).csv(path)


def safe_column_names(names: list[str]) -> dict[str, str]:
    """Map names with spaces (or other characters Parquet rejects) to underscores; reject collisions."""
    mapping: dict[str, str] = {}
    seen: dict[str, str] = {}
    for n in names:
        new = re.sub(r"[ ,;{}()\n\t=]", "_", n)
        key = new.lower()
        if key in seen:
            raise ValueError(f"columns {seen[key]!r} and {n!r} both become {new!r}")
        seen[key] = n
        mapping[n] = new
    return mapping
