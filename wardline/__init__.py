"""Wardline: a hospital data warehouse built from Spark jobs.

Five source files (patients, doctors, appointments, admissions and bills) are ingested,
validated, cleaned and published as a star schema with reporting views and dashboard metrics.
"""

__version__ = "0.2.0"
