"""Readers and writers of the order and alert histories and of the reports."""
