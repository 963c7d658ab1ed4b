"""Readers and writers: Parquet tables, raw record frames, snapshot stores and text logs."""
