"""Readers and writers for input tables, stored tables and directories of raw files."""
