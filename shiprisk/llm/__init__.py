"""Preparation of text and vector corpora for model training: packing, removal of
repeated text, near-duplicates, similarity search, personal data, mixing, filters."""
