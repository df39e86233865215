"""The store's jobs: contract declarations, exports, checks, loads and the migration."""
