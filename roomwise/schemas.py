"""Explicit schemas of message bodies, fused readings and the minute store."""

from pyspark.sql import types as T

KEY = ["timestamp", "room_id"]

CO2_BODY = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("co2", T.DoubleType()),
])

HUMIDITY_BODY = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("humidity_ratio", T.DoubleType()),
])

LIGHT_MEASUREMENT = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("light_level", T.DoubleType()),
])

LIGHT_BODY = T.StructType([
    T.StructField("room_id", T.StringType()),
    T.StructField("measurements", LIGHT_MEASUREMENT),
])

TEMPERATURE_BODY = T.StructType([T.StructField("column1", T.StringType())])

# Poll answer of a light device: its last readings, oldest first.
LIGHT_POLL_BODY = T.StructType([
    T.StructField("room_id", T.StringType()),
    T.StructField("measurements", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])

# Measures carried by each feed, in output order.
FEED_MEASURES = {
    "co2": ["co2"],
    "humidity": ["humidity", "humidity_ratio"],
    "light": ["light_level"],
    "temperature": ["temperature_in_fahrenheit", "temperature_in_celsius"],
}
FEEDS = list(FEED_MEASURES)
ALL_MEASURES = [m for f in FEEDS for m in FEED_MEASURES[f]]

FUSED_COLUMNS = [
    "timestamp", "room_id", "co2", "humidity", "humidity_ratio", "light_level",
    "temperature_in_fahrenheit", "temperature_in_celsius",
]

FUSED = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("room_id", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in FUSED_COLUMNS[2:]],
])

# Features of the occupancy model, in the order the scorer uses them.
TRAINING_FEATURES = ["Temperature", "Humidity", "Light", "CO2", "HumidityRatio"]
FUSED_FEATURES = ["temperature_in_celsius", "humidity", "light_level", "co2", "humidity_ratio"]

TRAINING_FILE = T.StructType([
    T.StructField("date", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in TRAINING_FEATURES],
    T.StructField("Occupancy", T.IntegerType()),
])

# Entry of one room in a minute snapshot, in display order.
ROOM_ENTRY_FIELDS = [
    "light_level", "humidity", "humidity_ratio", "co2",
    "temperature_in_fahrenheit", "temperature_in_celsius", "is_occupied",
]

STORE_COLUMNS = ["site_id", "timestamp", "room_id", "co2", "humidity", "humidity_ratio", "light_level",
                 "temperature_in_fahrenheit", "temperature_in_celsius", "is_occupied"]

LANDED_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
