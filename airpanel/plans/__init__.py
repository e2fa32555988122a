"""Plans: whole jobs that read stored tables, run operators and publish results."""
