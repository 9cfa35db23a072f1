"""Models trained on the index: clusters, latent dimensions, topics, subjects and rankings."""
