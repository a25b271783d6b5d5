"""Readers and writers: table folders, landed response files, the readings table."""
