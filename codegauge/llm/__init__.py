"""Training-data preparation: deduplication, filtering, extraction and tokenization of large text corpora."""
