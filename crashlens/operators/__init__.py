"""Reusable DataFrame operators: relational helpers, features, k-means, silhouette."""
