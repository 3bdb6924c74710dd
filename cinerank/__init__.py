"""cinerank: a movie recommender's data jobs written as Spark DataFrame programs.

The package turns a movie catalogue, a rating history, user tags, user profiles,
model factors and a live rating log into the tables a recommender serves:
popularity statistics, per-genre top lists, matrix-factorization lists, item
similarity, text search, blended lists with a cold-start fallback, and lists
refreshed from a stream of ratings.

Layout:
  functions/  column expressions (parsing, hashing, tokens, vectors, months)
  sources/    readers and writers: raw loader files, stored tables, the log
  operators/  DataFrame-in, DataFrame-out building blocks
  streaming/  Structured Streaming jobs over the rating log
  plans/      whole jobs over a folder of tables, one function per job
"""
