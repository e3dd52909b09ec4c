"""Run SQL scripts against imported tables, standalone or as the final step of a workflow."""
