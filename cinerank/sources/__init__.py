"""Readers and writers: archive tables, raw delivery lines, text output."""
