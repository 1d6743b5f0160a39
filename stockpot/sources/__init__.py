"""Readers and writers for tables, CSV files, archives, image folders and text reports."""
