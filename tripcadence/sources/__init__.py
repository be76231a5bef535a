"""Readers and writers for input tables, CSV files, stored tables, reports and scratch space."""
