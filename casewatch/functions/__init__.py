"""Column-level rules shared by every operator: null tokens, numbers, dates,
code books, percentages and URL helpers.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""
