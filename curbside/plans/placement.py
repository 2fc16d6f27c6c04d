"""Positions for trips from files that name only the pickup zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.numeric import finite
from curbside.operators.cleaning import DEFAULT_CONFIG, CleaningConfig, clean, enrich, first_failed_rule
from curbside.operators.containment import RegionIndex
from curbside.operators.ids import stable_ids
from curbside.plans.ingest import write_clean_store
from curbside.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, TRIP_COLUMNS
from curbside.session import stored

POSITION = ["pickup_longitude", "pickup_latitude"]


def place_trips(trips: DataFrame, regions: RegionIndex, seed: int = 1, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Give rows without a pickup position that of a clean trip from the same zone, drawn at random, and add ``placed``.

    Every clean trip of the zone is equally likely, and each row draws for itself, repeated rows too: equal rows are counted
    and told apart by number, so the draws don't depend on partitioning. Rows without a zone code, or whose zone has no clean
    trip, stay as they are. Draws meet trips on zone and number, so a busy zone spreads over the cluster.
    """
    lacking = finite(F.col(POSITION[0])).isNull() | finite(F.col(POSITION[1])).isNull()
    donors = clean(trips.where(~lacking), regions, config).where(F.col("pickup_location_id").isNotNull())
    numbered = stable_ids(donors.select(F.col("pickup_location_id").alias("zone"), *POSITION, "trip_id", "received_at"),
                          F.col("zone"), [*POSITION, "trip_id", "received_at"])
    donors = stored(numbered.select("zone", F.col("id").bitwiseAND((1 << 32) - 1).alias("number"), *[F.col(c).alias(f"donor_{c}") for c in POSITION]), "donors")
    sizes = donors.groupBy("zone").agg(F.count("*").alias("donors"))

    columns = trips.columns
    copies = trips.where(lacking).groupBy(*columns).agg(F.count("*").alias("copies"))
    copies = copies.select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("copy"))
    zoned = copies.join(sizes, F.col("pickup_location_id") == F.col("zone"), "left").drop("zone")
    # 50 bits keep the share exact, and below 1.
    share = F.pmod(F.xxhash64(F.lit(seed), "copy", *columns), F.lit(1 << 50)) / float(1 << 50)
    drawn = zoned.withColumn("number", F.floor(share * F.col("donors")))
    found = drawn.join(donors, (drawn["pickup_location_id"] == donors["zone"]) & (drawn["number"] == donors["number"]), "left")
    placed = F.col("zone").isNotNull()
    taken = {c: F.when(placed, F.col(f"donor_{c}")).otherwise(F.col(c)).alias(c) for c in POSITION}
    filled = found.select(*[taken.get(c, F.col(c)) for c in columns], placed.alias("placed"))
    return trips.where(~lacking).withColumn("placed", F.lit(False)).unionByName(filled)


def ingest_zone_trips(trips: DataFrame, regions: RegionIndex, output: str, seed: int = 1, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Place trips, clean them and replace the store at ``output``, whose table hotspot mining can read.

    Rows left without a position are quarantined as ``no_position``, others with the first rule they fail.
    """
    judged = enrich(place_trips(trips, regions, seed, config), regions, config)
    unplaced = finite(F.col(POSITION[0])).isNull() | finite(F.col(POSITION[1])).isNull()
    judged = judged.withColumn("failed_rule", F.when(unplaced, "no_position").otherwise(first_failed_rule(config)))
    write_clean_store(judged, output, [*TRIP_COLUMNS, "placed"])
    schema = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("placed", T.BooleanType())])
    return trips.sparkSession.read.schema(schema).parquet(f"{output}/table").select(*CLEAN_COLUMNS, "placed")
