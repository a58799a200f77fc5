"""Reusable DataFrame operators from which the reports and jobs are composed."""
