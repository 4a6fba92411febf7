"""Batch jobs that read and write stored tables, and the monthly pipeline that orchestrates them."""
