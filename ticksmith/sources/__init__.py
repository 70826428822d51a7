"""Readers and writers: stored tables, raw feed lines, whitelists, requests, report sinks."""
