"""Statistical models of leads and patients, fitted with Spark aggregations."""
