"""Readers and writers for trip tables, dataset folders and tables maintained by jobs."""
