"""JDBC options for the user dimension source and the table sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickyard.schemas import ATTRIBUTION_COLUMN_WIDTH


def read_users_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                    table: str = "users", num_partitions: int = 8,
                    lower_bound: int | None = None, upper_bound: int | None = None) -> DataFrame:
    """Read the four dimension columns, in parallel ranges of ``id`` when bounds are given.

    Spark builds the query: the selected columns are pushed into it and quoted
    for the database's dialect.
    """
    reader = (spark.read.format("jdbc").option("url", url).options(**properties).option("dbtable", table))
    if lower_bound is not None and upper_bound is not None:
        reader = (reader.option("partitionColumn", "id")
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load().select("id", "birthdate", "country_code", "web_user_agent")


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                column_types: str | None = None, batch_size: int = 10_000,
                num_partitions: int | None = None, replace: bool = False) -> None:
    """Append rows to a table, creating it when missing; with ``replace`` they take the place of all its rows."""
    writer = (df.write.format("jdbc").mode("overwrite" if replace else "append").option("truncate", "true").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).options(**properties))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.save()


ATTRIBUTION_COLUMN_TYPES = ", ".join(
    f"{name} VARCHAR({ATTRIBUTION_COLUMN_WIDTH})" for name in ("user_id", "order_id", "marketing_channel"))
