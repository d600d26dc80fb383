"""Readers and writers: delivery tables, CSV files, JSON snapshots, output tables, JDBC."""
