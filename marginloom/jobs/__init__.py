"""Scheduled jobs: load, build, export, merge and the refresh that orchestrates them."""
