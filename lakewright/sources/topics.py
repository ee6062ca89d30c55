"""Read and write keyed records using Kafka topics or a file-based substitute."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.streaming import DataStreamWriter

# Columns that uniquely identify a consumed record, followed by the full column list.
POSITION_COLUMNS = ("topic", "partition_no", "record_offset")
RECORD_COLUMNS = (*POSITION_COLUMNS, "record_key", "record_value", "record_ts")

# Maps Kafka source column names to the names used in this library.
_KAFKA_COLUMN_MAPPING = {
    "topic": "topic",
    "partition": "partition_no",
    "offset": "record_offset",
    "key": "record_key",
    "value": "record_value",
    "timestamp": "record_ts",
}


def rejects_of(decoded: DataFrame) -> DataFrame:
    """Return the raw records that a decoder rejected, along with the rejection ``reason``."""
    return decoded.filter(col("reason").isNotNull()).select(*RECORD_COLUMNS, "reason")


@dataclass(frozen=True)
class TopicFolder:
    """Topics stored as Parquet files, partitioned by topic. Batch retries are idempotent."""

    folder: str

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Create a sink for a stream with ``topic``, ``record_key`` and ``record_value``."""
        writer = records.writeStream.format("parquet").partitionBy("topic")
        return writer.option("path", self.folder)

    def read(
        self, spark: SparkSession, value_schema: str, more_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read all published records and parse their JSON payloads into ``value``."""
        columns = [
            "topic string",
            "record_key binary",
            "record_value binary",
            *more_columns,
        ]
        records = spark.read.schema(", ".join(columns)).parquet(self.folder)
        value = from_json(col("record_value").cast("string"), value_schema)
        return records.withColumn("value", value)


@dataclass(frozen=True)
class KafkaCluster:
    """Topics on a Kafka cluster. Requires Spark's Kafka connector.

    Writes are at-least-once: a retried batch may be published twice, so consumers should
    deduplicate.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream committed records from the topics, starting at the earliest offsets."""
        kafka_options = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "kafka.isolation.level": "read_committed",
            **self._connection(),
        }
        records = spark.readStream.format("kafka").options(**kafka_options).load()
        return records.select(
            *(col(name).alias(alias) for name, alias in _KAFKA_COLUMN_MAPPING.items())
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Create a sink for a stream with ``topic``, ``record_key`` and ``record_value``."""
        renamed_df = records.withColumnsRenamed(
            {alias: name for name, alias in _KAFKA_COLUMN_MAPPING.items()}
        )
        kafka_options = {
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self._connection(),
        }
        return renamed_df.writeStream.format("kafka").options(**kafka_options)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topics = TopicFolder | KafkaCluster
