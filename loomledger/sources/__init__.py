"""Readers and writers at the edges: report files, raw tables, CSV, JDBC."""
