"""Training-data operators: preparing large text corpora for language models."""
