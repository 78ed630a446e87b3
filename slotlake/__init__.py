"""Spark jobs for processing periodic captures of class timetables.

Pages and JSON captures are ingested as *bronze* snapshots, one per item and capture. Snapshots are
merged into *silver*, one row per class. Reports, quality checks and models read either table.
"""

__version__ = "0.1.0"
