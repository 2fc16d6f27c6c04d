"""Table schemas and column groups shared by every job."""

from pyspark.sql import types as T

TRIP_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("ratecode_id", T.IntegerType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("pickup_location_id", T.IntegerType()),
    T.StructField("dropoff_location_id", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# Published monthly files have neither record ids nor arrival times.
MONTH_FILE_SCHEMA = T.StructType([f for f in TRIP_SCHEMA.fields if f.name not in ("trip_id", "received_at")])

# Columns added by enrichment, in output order.
DERIVED_COLUMNS = ["inside", "trip_time", "weekday", "hour", "score"]
CLEAN_COLUMNS = TRIP_COLUMNS + DERIVED_COLUMNS
CLEAN_SCHEMA = T.StructType(list(TRIP_SCHEMA.fields) + [
    T.StructField("inside", T.BooleanType()),
    T.StructField("trip_time", T.DoubleType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

REGION_SHAPES_SCHEMA = T.StructType([
    T.StructField("region_code", T.IntegerType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("geojson", T.StringType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("hour", T.StringType()),
    T.StructField("weekday", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lng", T.StringType()),
])

MINED_HOTSPOT_SCHEMA = T.StructType([
    T.StructField("run_at", T.TimestampNTZType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("vertices", T.ArrayType(T.ArrayType(T.DoubleType()))),
])

POINT = T.StructType([T.StructField("lng", T.DoubleType()), T.StructField("lat", T.DoubleType())])
RING = T.ArrayType(POINT)

RECOMMENDATION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("ring", RING),
    T.StructField("wkt", T.StringType()),
    T.StructField("min_lng", T.DoubleType()),
    T.StructField("min_lat", T.DoubleType()),
    T.StructField("max_lng", T.DoubleType()),
    T.StructField("max_lat", T.DoubleType()),
])
