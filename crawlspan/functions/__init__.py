"""Per-row helpers run by Spark in Arrow batches (HTML, URLs, gzip) and small column expressions."""
