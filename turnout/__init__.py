"""turnout: RSVP analytics on Spark.

Ingests a feed of RSVPs (a member answers an event run by a group), keeps keyed
tables of RSVPs, groups and events up to date, enriches and reconciles them,
raises burst alerts, ranks trending events, answers dashboard queries, clusters
groups by topic and predicts event attendance.  Every job is a DataFrame
transformation; I/O stays at the edges in ``turnout.sources`` and the
``turnout.plans`` jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
