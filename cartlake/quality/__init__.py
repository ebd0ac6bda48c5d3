"""Data quality gates that abort a refresh, and audits that report issues in the source data."""
