"""Preparation of language-model training data: sharding, archives, mixing, deduplication,
decontamination and quality selection over corpora of documents and web pages."""
