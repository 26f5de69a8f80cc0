"""Planning-cube analytics on Spark: conform forecast exports, build the monthly table, answer planning queries."""
