"""Preparing text for language-model training: quality rules, near-duplicate
and secret removal, licence and toxicity scans, mixing, sharding, tokenizing,
token files and vector search, each as a Spark job over whole tables."""
