"""Schema definitions for feeds and relational models: columns, types, maximum lengths and keys."""
