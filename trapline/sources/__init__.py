"""Readers that turn stored tables into typed DataFrames."""
