"""Assembled jobs over a folder of stored topic tables."""
