"""End-to-end jobs that chain the operators: ingest, profile, prepare, train and compare."""
