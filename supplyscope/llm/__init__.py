"""Operations of a training-data pipeline: cleaning, deduplication, mixing and
tokenisation of text, plus near-duplicate search over embeddings."""
