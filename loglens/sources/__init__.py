"""Scans of text folders, SequenceFiles and the Parquet and catalog tables."""
