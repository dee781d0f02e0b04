"""End-to-end batch jobs that read sources and write tables. All are safe to rerun after an interruption."""
