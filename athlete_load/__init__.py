"""Athlete GPS workload analytics on Spark.

Reads wearable-GPS exports (per-athlete files with keys in the name, and squad
feeds with keys in columns), repairs timing faults and speed spikes, and
computes peak rolling 1 to 10 minute intensities, minute-by-minute distance
profiles and report tables, in batch or as files land.
"""

from athlete_load.settings import DEFAULT, Settings

__all__ = ["DEFAULT", "Settings"]
