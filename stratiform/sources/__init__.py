"""Readers and writers: delivery files, Stata files and dated result folders."""
