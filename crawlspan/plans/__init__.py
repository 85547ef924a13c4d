"""Multi-step plans: the breadth-first crawl over captured fetches."""
