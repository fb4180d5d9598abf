SELECT * EXCLUDE (level, market, channel) FROM {{kpi_levels}} WHERE level = 'overview'
