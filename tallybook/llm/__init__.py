"""Training-data preparation on Spark: archives, deduplication, filtering, mixing, packing and formatting."""
