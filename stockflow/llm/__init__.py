"""Training-data operators: cleaning, deduplication, scoring and mixing of text corpora on Spark."""
