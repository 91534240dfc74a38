"""DataFrame-to-DataFrame operators: ingest, history, validation, modelling, checks and defects."""
