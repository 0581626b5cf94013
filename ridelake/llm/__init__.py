"""Preparing text corpora for language-model training: filters, dedup, decontamination, tokenizing, packing."""
