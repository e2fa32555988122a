"""Operators for preparing training text at scale: filtering, deduplication, packing, encoding and sharding."""
