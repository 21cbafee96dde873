"""Data quality audits for issues that loads and reports hide: dropped documents, merged members and code conflicts."""
