"""Structured Streaming jobs: continuous ingest, pairing and profiling with restartable checkpoints."""
