"""Reading landed captures and reading or writing stored tables."""
