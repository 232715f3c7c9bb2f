"""Streaming validation of engagement-log deliveries.

Most jobs of this package are batch jobs over whole tables.  Two streams follow
the log: one reports for every micro-batch of new files the same outcome counts as
the batch validation report, so a bad delivery is visible before it is cleaned;
the other keeps daily engagement per pin up to date.
"""
