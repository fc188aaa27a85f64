"""Structured Streaming jobs: the producer, the consumer and the downstream monitors."""
