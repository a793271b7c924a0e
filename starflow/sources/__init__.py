"""Landing-table schemas and readers, and catalog registration of stored tables."""
