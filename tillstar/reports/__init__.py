"""Reports on the star schema, source feeds and audit logs."""
