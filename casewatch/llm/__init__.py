"""Preparing text corpora for language-model training: filtering, extraction,
de-duplication, scoring and tokenising as Spark jobs."""
