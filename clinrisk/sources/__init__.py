"""Readers and writers: document collections, CSV, the raw extract, feature tables."""
