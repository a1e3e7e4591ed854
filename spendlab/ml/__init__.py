"""Revenue model: polynomial terms, splits and folds, distributed least squares, Spark ML pipeline, registry."""
