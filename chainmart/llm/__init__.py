"""Preparing text corpora for language-model training: cleaning, deduplication,
decontamination, scoring and packing of documents, as Spark jobs."""
