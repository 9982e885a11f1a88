"""Readers that turn raw inputs (log rows, run records, zipped logs, JSON reports)
into clean tables, and the writers that store tables."""
