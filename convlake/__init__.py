"""convlake: conversation-corpus and training-run analytics as Spark DataFrame jobs.

Subpackages:
  sources    - table readers, JSON-lines / text / file-listing sources and sinks
  functions  - reusable Column expressions (JSON validity, tokens, roles, log patterns)
  operators  - DataFrame -> DataFrame operators, grouped by domain
  plans      - multi-step batch jobs that read tables, write outputs and report
  streaming  - Structured Streaming jobs over growing tables
"""

__version__ = "0.1.0"
