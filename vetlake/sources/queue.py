"""File-based upload queue: UTF-8 text files with one JSON message per line, partitioned by upload date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.functions.binding import expand_struct
from vetlake.functions.strict_json import encode_payload
from vetlake.functions.times import utc_date
from vetlake.operators.messages import (
    UPLOAD_FIELDS,
    UPLOAD_TOPIC,
    encode_upload_messages,
    parse_upload_message,
)
from vetlake.sources.filesystem import Location
from vetlake.sources.folder import UNLIMITED_FILE_AGE


class UploadQueue:
    """Queue of upload notifications, published by the upload job and consumed by ingestion."""

    def __init__(self, spark: SparkSession, location: str):
        if not location:
            raise ValueError("The upload queue needs a location.")
        self.spark = spark
        self.location = location
        Location(spark, location).make_folder()

    def publish(self, stored_files_df: DataFrame) -> None:
        """Publish a message for each file not already in the queue, checking only the matching date partitions."""
        uploads_df = stored_files_df.withColumn(
            "day", utc_date(F.col("uploaded_at")).cast("string")
        )
        if existing_partitions := Location(self.spark, self.location).children():
            # Safe to collect: the number of distinct dates is small.
            partitions = {
                f"day={row.day}"
                for row in uploads_df.select("day").distinct().collect()
            }.intersection(existing_partitions)
            uploads_df = uploads_df.join(
                self._messages(
                    [f"{self.location}/{partition}" for partition in partitions]
                ),
                "asset_id",
                "left_anti",
            )
        messages_df = (
            encode_upload_messages(uploads_df)
            .select("day", "message")
            .hint("rebalance", "day")
        )
        messages_df.write.mode("append").partitionBy("day").text(self.location)

    def messages(self) -> DataFrame:
        """Return every published ``message`` with its eight parsed fields, all as strings."""
        return self._messages([self.location])

    def _messages(self, paths: list[str]) -> DataFrame:
        lines_df = self.spark.read.text(
            paths, recursiveFileLookup=True
        ).withColumnRenamed("value", "message")
        return lines_df.select(
            "message", expand_struct(parse_upload_message(F.col("message")))
        ).select(*UPLOAD_FIELDS, "message")

    def deliveries(self, streaming: bool = False) -> DataFrame:
        """Return the messages in the ``queue_messages`` schema, which ingestion expects from any broker."""
        reader = (
            self.spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
            if streaming
            else self.spark.read
        )
        lines_df = reader.text(self.location, recursiveFileLookup=True)
        return lines_df.select(
            F.xxhash64("value").alias("message_id"),
            F.lit(UPLOAD_TOPIC).alias("topic"),
            F.col("_metadata.file_modification_time").alias("publish_time"),
            encode_payload(F.col("value")).alias("payload"),
        )
