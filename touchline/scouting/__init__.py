"""Cross-league player analysis: benchmarks, similarity search, clustering, imputation and entity resolution."""
