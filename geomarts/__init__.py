"""Geo-analytics of a social network's event log, as Spark DataFrame operators and jobs."""
