"""The record rules and the jobs built from them.

Every job takes ``(spark, location)`` -- a SparkSession and the folder holding
the source tables -- and returns a lazy DataFrame.  Composable pieces take a
:class:`recordweave.sources.tables.SourceTables` instead, so that jobs can be
combined and run on curated, snapshotted or in-memory tables.
"""
