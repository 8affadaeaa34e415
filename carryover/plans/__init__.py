"""End-to-end jobs: staging, migration, resume, incremental loads, archiving and rollback."""
