"""Jobs that publish tables for downstream consumers or update stored tables incrementally."""
