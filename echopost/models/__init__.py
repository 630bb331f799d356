"""Models trained on traffic data. Each is fitted with Spark aggregations over the full input."""
