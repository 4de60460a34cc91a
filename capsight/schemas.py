"""Declared schemas of the six raw source tables."""

from __future__ import annotations

from pyspark.sql import types as T

TAG = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])

SOURCES: dict[str, T.StructType] = {
    "transaction_lines": T.StructType([
        T.StructField("outlet_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("distributor_id", T.StringType()),
        T.StructField("volume_liters", T.DoubleType()),
        T.StructField("total_bill_value", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]),
    "outlet_master": T.StructType([
        T.StructField("outlet_id", T.LongType()),
        T.StructField("outlet_name", T.StringType()),
        T.StructField("outlet_type", T.StringType()),
        T.StructField("outlet_size", T.StringType()),
        T.StructField("cooler_count", T.IntegerType()),
        T.StructField("registered_on", T.DateType()),
    ]),
    "outlet_coordinates": T.StructType([
        T.StructField("outlet_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]),
    "distributor_seasonality": T.StructType([
        T.StructField("distributor_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("seasonality_index", T.StringType()),
    ]),
    "holiday_list": T.StructType([
        T.StructField("holiday_date", T.DateType()),
        T.StructField("holiday_name", T.StringType()),
        T.StructField("holiday_type", T.StringType()),
    ]),
    "poi_elements": T.StructType([
        T.StructField("element_id", T.LongType()),
        T.StructField("element_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("tags", T.ArrayType(TAG)),
    ]),
}

SOURCE_NAMES = tuple(SOURCES)
