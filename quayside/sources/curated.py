"""The written clean order table: its declared schema and existence check."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, I, B = StringType(), IntegerType(), BooleanType()
ORDER_TABLE_SCHEMA = StructType(
    [
        StructField(name, dtype, True)
        for name, dtype in (
            ("order_id", LongType()),
            ("market", S),
            ("region", S),
            ("delivery_status", S),
            ("order_status", S),
            ("shipping_mode", S),
            ("late_delivery_risk", I),
            ("actual_days", I),
            ("scheduled_days", I),
            ("order_date", TimestampNTZType()),
            ("shipping_date", TimestampNTZType()),
            ("order_month", DateType()),
            ("order_year", I),
            ("duration_gap_days", I),
            ("shipment_elapsed_hours", DoubleType()),
            ("eligible", B),
            ("is_late", B),
            ("is_canceled", B),
            ("complete_closed", B),
            ("sensitivity_eligible", B),
            ("sensitivity_late", B),
        )
    ]
)


def require_exists(spark: SparkSession, location: str) -> None:
    """Raise ``FileNotFoundError`` unless ``location`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(location)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no written table at {location}")
