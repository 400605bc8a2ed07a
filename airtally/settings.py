"""Default settings shared across jobs."""

# Streams trigger a micro-batch every ten seconds, rate-limited to 1,000 records per second per partition.
BATCH_SECONDS = 10
RECORDS_PER_PARTITION = 10_000

# Maximum number of records per file in a file-based topic.
RECORDS_PER_FILE = 10_000

# Consumer group under which the metrics job commits its offsets.
METRICS_GROUP = "metrics"
