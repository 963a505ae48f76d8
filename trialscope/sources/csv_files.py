"""CSV exports: a lossless writer, a reader with a declared schema, and inference.

Registry downloads are CSV files whose quoted fields may hold commas, doubled
quotes and line breaks.  The writer and reader here agree on one dialect so that
a round trip returns every value unchanged:

- fields are quoted where needed and quotes inside them are doubled;
- NULL is written as an unquoted empty field and empty text as `""`, so the two
  stay apart;
- leading and trailing spaces are kept, timestamps keep their microseconds.

A multi-line CSV file cannot be split, so one file is read by one task; write
and read a folder of many files to spread the work.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trialscope.functions.names import by_name
from trialscope.schema import EXPORT_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Read-side NULL marker.  An unquoted empty field is reported as this text and
# then turned into NULL, while a quoted empty field stays empty text.  A value
# equal to the marker itself would also read as NULL.
_NULL_MARKER = "\u0000null\u0000"

# How the fields of a record are read, whoever finds the records.
FIELD_OPTIONS = {
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write `df` as header CSV files in the new folder `path`, keeping NULL apart from empty text.

    The write fails if `path` exists, so no earlier output is ever replaced.
    `compression` is a codec of Spark's CSV writer, such as `gzip`.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("compression", compression)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def schema_in_header_order(names: list[str], declared: StructType) -> StructType:
    """The declared fields where the header has them, other columns as text."""
    missing = [name for name in declared.names if name not in names]
    if missing:
        raise ValueError(f"columns missing from the CSV header: {', '.join(missing)}")
    return StructType([declared[n] if n in declared.names else StructField(n, StringType()) for n in names])


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    multi_line: bool = True,
    escape: str = '"',
) -> DataFrame:
    """Read header CSV files, with a declared schema or, when `schema` is None, inferred types.

    A declared schema skips the inference pass over the data, which matters on
    large exports.  Its types apply by column name: the header may have the
    columns in another order, further columns follow the declared ones as text,
    and a missing one raises an error.  All files must have the same header;
    reading one that differs fails (see `read_csv_downloads`).  `escape='"'` reads doubled quotes as written by `write_csv`.
    Spark's own default is a backslash, under which a field with a doubled
    quote followed by a comma splits and shifts later columns; pass
    `escape="\\\\"` to get that.  Malformed records become NULL fields instead
    of stopping the job.
    """
    reader = (
        spark.read.options(**FIELD_OPTIONS)
        .option("header", True)
        .option("multiLine", multi_line)
        .option("escape", escape)
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = reader.csv(path).columns
    if not names:  # files without any line
        return reader.schema(schema).csv(path)
    found = reader.schema(schema_in_header_order(names, schema)).option("enforceSchema", False).csv(path)
    extra = [name for name in names if name not in schema.names]
    return found.select(*map(by_name, [*schema.names, *extra]))


def read_csv_downloads(spark: SparkSession, folder: str, schema: StructType | str = EXPORT_SCHEMA) -> DataFrame:
    """Read all CSV files in and below `folder`, each by its own header.

    Headers may differ in the order of columns and in extra columns; these are
    text, and NULL for files without them.  A file that lacks a declared column
    raises an error that names the column.  A header must not hold line breaks.
    Files with equal headers are read together, and the headers are found in one
    distributed pass.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder)
    starts = lines.where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("path"), "value", F.monotonically_increasing_id().alias("line")
    )
    headers = starts.groupBy("path").agg(F.min_by("value", "line").alias("header"))
    layouts = headers.groupBy("header").agg(F.collect_list("path").alias("paths")).orderBy("header").collect()
    if not layouts:
        return spark.createDataFrame([], schema)
    tables = [read_csv(spark, [unquote(path) for path in layout.paths], schema) for layout in layouts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def read_export_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read registry export CSV files into the twenty text columns, `file_id` and `exported_at`."""
    return read_csv(spark, path, EXPORT_SCHEMA, multi_line=multi_line)


def infer_csv_schema(
    spark: SparkSession, path: str, sampling_ratio: float = 1.0, multi_line: bool = True
) -> DataFrame:
    """Column names from the header and types inferred from the values.

    Returns one row per column: position, column_name and data_type (Spark's
    simple type name).  Inference reads the files once; `sampling_ratio` below 1
    reads a sample instead, which is faster on large exports but may settle on a
    narrower type than the full data needs.
    """
    inferred = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("preferDate", True)
        .csv(path)
        .schema
    )
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(inferred.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
