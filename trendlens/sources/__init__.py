"""Readers and writers: input tables, message files, stored results and reports."""
