"""Stage tables: Parquet tables written by streams and read back as streams.

Each writer and each reader has its own checkpoint, so several independent consumers can read
one table, each seeing every row exactly once, and a restarted query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def table_stream_read(spark: SparkSession, location: str, schema) -> DataFrame:
    """Read a stage table's Parquet folder as a stream (schema declared)."""
    return spark.readStream.schema(schema).parquet(location)


def create_stage_table(spark: SparkSession, name: str, schema: str, location: str,
                       properties: dict[str, str] | None = None) -> None:
    """Register a named Parquet table at ``location`` with table properties (if absent)."""
    props = ""
    if properties:
        items = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        props = f" TBLPROPERTIES ({items})"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet "
              f"LOCATION '{location}'{props}")
    if properties:
        # also tag a table that already existed
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({items})")


def table_stream_sink(stream: DataFrame, name: str, location: str, checkpoint: str,
                      properties: dict[str, str] | None = None,
                      query_name: str | None = None) -> StreamingQuery:
    """Append a stream to a named table until no input remains (``availableNow``).

    The table is created with its properties on first use; the checkpoint makes a restart
    append only rows it has not written.
    """
    spark = stream.sparkSession
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stream.schema.fields)
    create_stage_table(spark, name, schema, location, properties)
    writer = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .option("path", location).outputMode("append").trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
