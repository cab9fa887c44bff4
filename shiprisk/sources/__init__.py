"""Typed readers of the raw tables, staging (parsing and cleaning) and writers."""
