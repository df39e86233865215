"""Column-level building blocks: variant typing, patterns, JSON shaping and document ids."""
