"""Readers and writers at the edges of the jobs: landing tables, stored tables, files, JDBC."""
