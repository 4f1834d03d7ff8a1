"""Decoding message-broker records (binary JSON bodies) into flat order events.

The envelope columns are those a broker source delivers: ``body`` (binary),
``enqueuedTime``, ``offset``, ``sequenceNumber`` and ``partition``. The same
function applies to a batch table, a streaming file source holding landed
envelopes, or ``spark.readStream.format("kafka")`` with the columns renamed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StringType, StructField,
                               StructType)

from strata.functions.parsing import parse_iso_local_timestamp

# The sixteen fields of an order event body, with their types.
ORDER_EVENT_SCHEMA = StructType([
    StructField("order_id", StringType()),
    StructField("customer_id", StringType()),
    StructField("customer_name", StringType()),
    StructField("location", StringType()),
    StructField("product_id", StringType()),
    StructField("product_name", StringType()),
    StructField("category", StringType()),
    StructField("brand", StringType()),
    StructField("order_status", StringType()),
    StructField("payment_method", StringType()),
    StructField("quantity", IntegerType()),
    StructField("discount_pct", DoubleType()),
    StructField("total_amount", DoubleType()),
    StructField("base_price", DoubleType()),
    StructField("unit_price", DoubleType()),
    StructField("order_timestamp", StringType()),
])

_STARTS_OBJECT = r"^\s*\{"


def _decoded(schema: StructType) -> Column:
    """The body's fields if it is exactly one JSON object, else NULL.

    The body is read as the first of two array elements. The second holds a
    hash of the body, so it only comes back in its place when the parser has
    read the whole body as one object: text after the object, an early closing
    bracket or a second object all fail.
    """
    text = F.col("body").cast("string")
    ends = StructType([*schema.fields, StructField("__end", StringType())])
    mark = F.xxhash64(text).cast("string")
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',{"__end":"'), mark, F.lit('"}]')), ArrayType(ends), {"mode": "PERMISSIVE"})
    whole = text.rlike(_STARTS_OBJECT) & (F.size(items) == 2) & (F.get(items, F.lit(1))["__end"] == mark)
    return F.when(whole, F.get(items, F.lit(0)))


def parse_event_envelope(messages: DataFrame, schema: StructType = ORDER_EVENT_SCHEMA) -> DataFrame:
    """Flatten broker records into one event row per record.

    Keeps every record (redeliveries included). A body that is empty or not
    one complete JSON object yields NULL in every field; a missing field is
    NULL. Adds ``order_timestamp_parsed``, the broker position columns and
    ``bronze_timestamp`` (processing time).
    """
    fields = [F.col("__e")[f.name].alias(f.name) for f in schema.fields]
    return (messages.select(_decoded(schema).alias("__e"), "enqueuedTime", "offset", "sequenceNumber", "partition")
            .select(*fields,
                    parse_iso_local_timestamp(F.col("__e")["order_timestamp"]).alias("order_timestamp_parsed"),
                    F.col("enqueuedTime").cast("timestamp").alias("event_time"),
                    F.col("offset").alias("eventhub_offset"),
                    F.col("sequenceNumber").alias("sequence_number"),
                    F.col("partition").alias("partition_id"),
                    F.current_timestamp().alias("bronze_timestamp")))


def malformed_bodies(messages: DataFrame, schema: StructType = ORDER_EVENT_SCHEMA) -> DataFrame:
    """Count of broker records whose body is not one complete JSON object (one row)."""
    return messages.agg(F.count_if(_decoded(schema).isNull()).cast("bigint").alias("malformed_records"))
