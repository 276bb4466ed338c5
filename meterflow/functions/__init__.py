"""Column-level building blocks: exact money measures, row rules, file names."""
