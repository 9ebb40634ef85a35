"""Readers and writers for input tables, API formats, landing files, stored tables and sheets."""
