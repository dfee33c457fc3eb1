"""Composed jobs and the query catalog: functions of (spark, data folder)."""
