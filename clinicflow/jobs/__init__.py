"""Entry points, one per report: each takes a session and the folder holding the tables."""
