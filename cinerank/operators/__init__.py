"""DataFrame-in, DataFrame-out building blocks of the recommender's jobs."""
