"""Read-only audits of raw data quality and the effects of the cleaning rules."""
