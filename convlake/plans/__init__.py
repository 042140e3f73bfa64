"""Multi-step batch jobs: read inputs, write results and quarantine tables, report counts."""
