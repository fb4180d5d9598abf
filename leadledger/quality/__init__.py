"""Three layers of data quality checks that gate a refresh, and audits that explain the results."""
