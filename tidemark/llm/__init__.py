"""Preparation of text corpora for model training: de-duplication, decontamination,
filtering, personal data, mixing, archives and transcripts."""
