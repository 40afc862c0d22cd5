"""Readers and writers: feed payloads, raw logs, schedules, marts, archives."""
