"""Models trained with Spark ML. Model size is bounded by the number of features, not the number of rows."""
