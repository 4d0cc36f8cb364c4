"""Reports on data that is missing, duplicated or dropped between the sources and the warehouse."""
