"""Readers for source tables, lookup files and JDBC, and the lake writer."""
