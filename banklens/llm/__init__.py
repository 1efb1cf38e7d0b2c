"""Operators that prepare text for language-model training: filtering, deduplication,
decontamination, mixing and tokenized output, all as Spark jobs."""
