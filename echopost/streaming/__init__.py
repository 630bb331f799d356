"""Structured Streaming: clocks, the delay queue, the re-delivery service and its monitoring queries."""
