"""Message logs in Kafka's column layout: topic, partition, offset, timestamp, key, value."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, "
                  "key string, value string")


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str],
               options: dict[str, str] | None = None, stream: bool = True) -> DataFrame:
    """Messages of several topics from Kafka, keys and values decoded as UTF-8.

    Needs the Kafka connector on the class path.
    """
    reader = spark.readStream if stream else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
          .option("subscribe", ",".join(topics)).options(**(options or {})).load())
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def publish_messages(messages: DataFrame, broker_options: dict[str, str] | None = None,
                     folder: str | None = None) -> DataFrame:
    """Publish ``topic, key, value`` rows; returns the rows as published.

    With ``broker_options`` the rows go to Kafka (one message per row).
    Otherwise they are appended to ``folder`` as a Parquet "folder topic",
    split by publication and topic; a rerun appends them again, like a
    producer would, and returns its own rows only.
    """
    rows = messages.select("topic", "key", "value")
    if broker_options:
        rows.write.format("kafka").options(**broker_options).save()
        return rows
    if folder is None:
        raise ValueError("either broker_options or folder is needed")
    publication = uuid.uuid4().hex
    rows.withColumn("publication", F.lit(publication)).write.mode("append").partitionBy(
        "publication", "topic").parquet(folder)
    published = messages.sparkSession.read.schema("key string, value string, publication string, topic string")
    return published.parquet(folder).where(F.col("publication") == publication).select("topic", "key", "value")
