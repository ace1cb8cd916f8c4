"""Structured Streaming jobs.

Each job is a class that accepts any streaming DataFrame and stores its checkpoint and tables under one ``output``
folder. A companion function runs the job on the standard input tables. By default it processes all available data
and stops; with ``live``, it triggers every 30 seconds until stopped.
"""
