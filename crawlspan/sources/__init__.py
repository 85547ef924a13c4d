"""Table schemas, versioned tables, the page archive and bulk fetching."""
