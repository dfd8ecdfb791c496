"""Readers and writers: raw log files, the activity database table and example folders."""
