"""Writing the forecast submission file."""

from __future__ import annotations

from pyspark.sql import DataFrame

BOM = "\ufeff"


def write_forecast_csv(df: DataFrame, path: str, bom: bool = True, order_by: str = "report_date") -> None:
    """One CSV file with a header row and no index column, rows in date order.

    Spark has no UTF-8-with-BOM encoding option, so the byte-order mark is
    written as the first character of the first header name. The forecast
    is one row per series and day; it is gathered into one file on purpose,
    as a submission is a single file.
    """
    first = df.columns[0]
    out = df.withColumnRenamed(first, BOM + first) if bom else df
    key = BOM + order_by if bom and order_by == first else order_by
    (
        out.repartition(1)
        .sortWithinPartitions(key)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .csv(path)
    )
