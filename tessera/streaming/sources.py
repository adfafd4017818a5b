"""Stream sources: text and JSON files arriving in a folder, and message logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.messages import MESSAGE_SCHEMA, read_kafka


def text_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder``: ``file`` (the file name) and ``line``.

    Files already present at the first start are read too, oldest first;
    ``files_per_batch`` bounds how many files one micro-batch takes (all that
    have arrived by default).  Only
    LF ends a line, so a carriage return before it stays part of the line.
    """
    reader = spark.readStream.schema("value string").option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder).select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))


def message_stream(spark: SparkSession, source: str, topics: list[str] | None = None,
                   files_per_batch: int | None = 1, broker: str | None = None) -> DataFrame:
    """Messages in Kafka's column layout, optionally restricted to ``topics``.

    With ``broker`` set, ``source`` is ignored and the topics are subscribed
    on that Kafka cluster.  Otherwise ``source`` is a folder topic: Parquet
    files of the same columns arriving in a folder.
    """
    if broker:
        return read_kafka(spark, broker, topics or [], stream=True)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    if topics:
        stream = stream.filter(F.col("topic").isin(*topics))
    return stream


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines received over TCP from ``host:port`` as ``line`` (no replay on restart)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port).load()
            .select(F.col("value").alias("line")))


def publish_stream(messages: DataFrame, checkpoint: str, broker_options: dict[str, str] | None = None,
                   folder: str | None = None, trigger: dict | None = None):
    """Continuously publish a stream of ``topic, key, value`` rows.

    With ``broker_options`` the rows go to Kafka; otherwise they are appended
    to ``folder`` as a Parquet folder topic split by topic.  Returns the
    started query.
    """
    rows = messages.select("topic", "key", "value")
    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    if broker_options:
        writer = writer.format("kafka").options(**broker_options)
    else:
        if folder is None:
            raise ValueError("either broker_options or folder is needed")
        writer = writer.format("parquet").option("path", folder).partitionBy("topic")
    return writer.trigger(**(trigger or {"availableNow": True})).start()
