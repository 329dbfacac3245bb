"""Readers and writers: the month-partitioned raw lake, landed API pages, the records API, CSV files."""
