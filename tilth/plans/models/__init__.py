"""Statistical models. Each pass aggregates in Spark and collects only a few sums to the driver."""
