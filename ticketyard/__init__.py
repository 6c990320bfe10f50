"""A ticket-sales warehouse on Apache Spark: raw exports to bronze, clean rows, silver,
a star schema with repeatable surrogate keys, incremental merges and gold aggregates."""
