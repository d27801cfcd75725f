"""Structured Streaming: the order-file poller and marts kept current as files arrive."""
