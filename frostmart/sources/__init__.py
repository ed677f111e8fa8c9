"""Readers and writers: sales exports, input folders, weather APIs and snapshots, the warehouse catalog, CSV exports."""
