"""civicflow: contact enrichment and monitoring jobs on Apache Spark.

The package turns the raw tables of a contact-management (CRM) database and
the data landed around it (web responses, social posts, disk reports) into
the tables a campaigning organisation works with: constituency assignments
kept as dated relationship history, member directories and job histories,
social handles, warehouse snapshots, post monitoring and fleet capacity
alerts.

Every job is a function from DataFrames to DataFrames, so Catalyst plans the
whole job; I/O stays at the edges in :mod:`civicflow.sources`.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
