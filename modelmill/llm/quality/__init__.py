"""Document quality scoring based on text content and source site."""
