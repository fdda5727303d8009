"""Pipeline orchestration, from the input tables to the report."""
