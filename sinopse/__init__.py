"""Indicator analytics on Spark: load wide exports, keep current values, build dashboard reports."""
