"""Readers and writers. All paths are passed as arguments and all schemas are declared explicitly."""
