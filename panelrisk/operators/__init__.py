"""DataFrame operators: ingest, cleaning, ranks, statistics, preparation, metrics and training."""
