"""End-to-end jobs: read the tables or folders, run the operators, write the sinks."""
