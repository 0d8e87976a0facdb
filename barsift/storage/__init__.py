"""Persistent storage for jobs: restartable tables, the workspace and its runs, the journal and the feature store."""
