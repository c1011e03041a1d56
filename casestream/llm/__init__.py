"""Operators that turn raw text into training data: filter, de-duplicate, format, shard and pack."""
