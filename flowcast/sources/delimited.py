"""Loading delimited files of which some lines can't be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowcast.sources.feeds import csv_options
from flowcast.sources.store import Store

LINE = "_line"
#: A comma that parts two fields: an even number of quotes follows it.
COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def load_lines(spark: SparkSession, path: str, schema: StructType, store: Store, table: str) -> tuple[DataFrame, DataFrame]:
    """Stores the readable lines as rows of ``schema``, and the others with their text; returns both.

    A line can't be read if it has more or fewer fields than ``schema`` (reason
    ``fields``), or a field that is neither empty nor of its type (``value``).
    The files are read once; each starts with a header line.
    """
    marked = StructType([*schema.fields, StructField(LINE, StringType())])
    read = csv_options(spark.read.schema(marked)).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", LINE).csv(path)
    stored = store.write(read.withColumn("readable", F.col(LINE).isNull().cast("int")), table, partition_by=("readable",))
    good = stored.where("readable = 1").select(*schema.fieldNames())
    line = F.col(LINE)
    reason = F.when(F.size(F.split(line, COMMA)) != len(schema), "fields").otherwise("value")
    return good, stored.where("readable = 0").select(line.alias("line"), reason.alias("reason"))
