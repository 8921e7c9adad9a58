"""Inputs and outputs: Parquet tables, the rule CSV, topics and landing folders."""
