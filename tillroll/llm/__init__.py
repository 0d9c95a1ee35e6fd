"""Preparing text corpora for language-model training: deduplication, quality,
privacy, language, decontamination, chat formatting and tokenization."""
