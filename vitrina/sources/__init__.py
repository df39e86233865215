"""Reading the store's tables and document batches, writing JSON, and collection tables."""
