"""Readers and writers: delimited files, layer tables and the paged API."""
