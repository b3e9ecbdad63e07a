"""Music-listening analytics on Spark: JSON log loading, a star schema of song plays, audits,
reports, streaming jobs and models.  See the README for an overview."""

__version__ = "0.1.0"
