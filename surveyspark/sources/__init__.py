"""Readers and writers: stored tables, fixed-width records, archives, prices, catalogs."""
