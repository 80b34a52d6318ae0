"""Dimensional ETL for observation feeds on Spark DataFrames.

Weather and air-quality snapshots are cleaned and typed, deduplicated per key, upserted into a star
schema and published day by day, with every run recorded in a ledger.
"""
