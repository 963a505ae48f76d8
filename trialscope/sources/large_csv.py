"""Loading one large CSV file whose quoted fields span lines, with many tasks.

Whether a line break ends a record depends on all quotes before it, so Spark's
reader gives such a file to one task.  Here the file is read as plain lines, which
can be split anywhere.  Each part of the file counts its quotes and, for either
case at its beginning, inside or outside a quoted field, the records that start in
it.  A running sum over the parts, a few numbers each, then tells every part where
it stands, and lines of one record are put together again.  Spark's CSV parser
reads the records' fields.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialscope.functions.names import by_name
from trialscope.operators.lookup import bounded_broadcast
from trialscope.schema import EXPORT_SCHEMA
from trialscope.session import shared_root
from trialscope.sources.csv_files import FIELD_OPTIONS, schema_in_header_order


def _counted_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its part of the file, and running counts within that part.

    `line` numbers the part's lines; `quoted` tells whether an odd number of the
    part's quotes precede the line; `even` counts the lines so far with an even number.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("place")
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    so_far = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    odd = (quotes % 2).cast("long")
    counted = lines.withColumns({"odd": odd, "line": F.row_number().over(so_far), "upto": F.sum(odd).over(so_far)})
    counted = counted.withColumn("quoted", (F.col("upto") - F.col("odd")) % 2 == 1)
    return counted.withColumn("even", F.sum((~F.col("quoted")).cast("long")).over(so_far)).drop("place", "upto")


def _where_parts_stand(counted: DataFrame) -> DataFrame:
    """For each part of the file: lines and records before it, and whether it begins inside a quoted field."""
    parts = counted.groupBy("part").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("odd").alias("quotes"), F.count_if(~F.col("quoted")).alias("even")
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    def sum_before(value: str | Column) -> Column:
        return F.coalesce(F.sum(value).over(before), F.lit(0))

    parts = parts.withColumn("inside", sum_before("quotes") % 2 == 1)
    starts = F.when(F.col("inside"), F.col("lines") - F.col("even")).otherwise(F.col("even"))
    return parts.withColumn("starts", starts).select(
        "part", "inside", sum_before("lines").alias("lines_before"), sum_before("starts").alias("records_before")
    )


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """record_no (0 for the header), first_line (from 1) and the text of each record of one CSV file.

    `path` names the file, or a folder that holds only this file.  Fields are quoted
    with `"`, and quotes inside them doubled.
    """
    shared_root(spark)
    counted = _counted_lines(spark, path).checkpoint()
    placed = counted.join(bounded_broadcast(_where_parts_stand(counted)), "part")
    starts = F.when(F.col("inside"), F.col("line") - F.col("even")).otherwise(F.col("even"))
    lines = placed.select(
        (F.col("records_before") + starts - 1).alias("record_no"),
        F.struct((F.col("lines_before") + F.col("line")).alias("number"), "value").alias("line"),
    )
    records = lines.groupBy("record_no").agg(F.array_sort(F.collect_list("line")).alias("lines"))
    text = F.array_join(F.transform("lines", lambda line: line["value"]), "\n")
    return records.select("record_no", F.col("lines")[0]["number"].alias("first_line"), text.alias("record"))


def read_large_csv(spark: SparkSession, path: str, schema: StructType | str = EXPORT_SCHEMA) -> DataFrame:
    """The rows of one large header CSV file, each with record_no (from 1) and first_line, the line it starts on.

    `schema` applies by column name, as in `read_csv`; further columns follow as
    text.  Every task reads a part of the file, and records may span parts.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = csv_records(spark, path).checkpoint()
    header = records.where("record_no = 0").select("record").first()
    names = next(csv.reader(io.StringIO(header[0], newline=""))) if header else schema.names
    found = schema_in_header_order(names, schema)
    fields = F.from_csv("record", found.toDDL(), FIELD_OPTIONS)
    rows = records.where("record_no > 0").select("record_no", "first_line", fields.alias("fields"))
    extra = [name for name in names if name not in schema.names]
    return rows.select("record_no", "first_line", *(F.col("fields")[name].alias(name) for name in [*schema.names, *extra]))
