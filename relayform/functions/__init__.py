"""Column functions: XML, JSON, headers, numbers."""
