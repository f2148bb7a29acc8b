"""vidtally: Spark-native analytics for daily snapshots of video-channel counters.

The library ingests raw API responses and daily drop sheets, loads them into
keyed dimension and snapshot tables, cleans and pseudonymises text and ids,
derives changes between snapshots, reshapes metrics between long and wide
form, and answers dashboard and data-quality questions.  Every operation is a
plain ``DataFrame -> DataFrame`` function built from Spark SQL expressions so
Catalyst can push filters and prune columns down to the Parquet scans.
"""

__version__ = "0.1.0"
