"""curbside: pickup-demand analytics on Spark.

Cleans street-hail trip records against validity rules and service-region
outlines, profiles demand by weekday and hour, relates revenue to trip
features, mines scored hotspot outlines per time slot, publishes them to a
serving table and answers whole tables of "where should I go next?" requests.
Every job is a function from DataFrames to DataFrames.
"""

__version__ = "0.1.0"
