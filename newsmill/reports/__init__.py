"""Read-only analyses of the corpus: coverage, sentiment, outlets, terms, entities, stories."""
