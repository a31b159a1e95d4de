"""Readers and writers: the landing listing of uploaded files and the feature store."""
