"""Lazy DataFrame-to-DataFrame operators over order and alert histories."""
