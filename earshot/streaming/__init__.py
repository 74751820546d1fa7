"""Structured Streaming jobs that keep warehouse tables up to date.

No job uses a watermark, so late events are never dropped. The state this requires is stored in date-partitioned
tables, and each micro-batch reads only the partitions it affects. Checkpoints are stored alongside the tables,
so a job restarted on the same warehouse resumes without data loss or duplicates.
"""
