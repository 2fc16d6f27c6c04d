"""Jobs: each public function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``
(taxi_trips, region_shapes, ride_requests, mined_hotspots).
"""
