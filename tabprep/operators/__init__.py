"""DataFrame operators: split, entity, imputation, labels, fuzzy matching,
encoders, profiles, missing-data analysis and embeddings."""
