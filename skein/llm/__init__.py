"""Training-data operations: text classifiers, near duplicates, mixing, packing, archives and vector search."""
