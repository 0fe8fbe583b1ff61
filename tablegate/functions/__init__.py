"""Scalar Spark expressions: lenient typing of text values and row digests."""
