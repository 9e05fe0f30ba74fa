"""Models trained on headlines: sentiment, categories, topics, named entities and news events."""
