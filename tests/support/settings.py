"""Spark session configuration shared across tests."""

# Disable broadcast joins and partition coalescing so Spark plans small tables like large ones.
FORCE_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
