"""Preparation of language-model training data: filtering, de-duplication, decontamination,
extraction, archiving, formatting, scoring and mixing of large text collections."""
