"""Preparation of text corpora for language-model training: mixing, language
identification, decontamination, secret scanning, deduplication, quality and
chat formatting."""
