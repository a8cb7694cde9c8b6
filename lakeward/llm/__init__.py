"""Preparing text corpora for language-model training: filters, de-duplication,
decontamination, mixing, sharding and tokenised output."""
