"""Run the six checks and build reports for a single table, multiple tables or multiple loads."""
