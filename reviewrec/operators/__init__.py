"""DataFrame operators: preparation, text features, sentiment, indexing,
factor models, serving and report statistics."""
