"""DataFrame -> DataFrame steps of the load, the reports and the extraction."""
