"""Readers and writers: CSV uploads, pattern files and map overlays."""
