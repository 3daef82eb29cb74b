"""Readers and writers: stored tables, uploaded CSV files, the watchlist, the audit log and exports."""
