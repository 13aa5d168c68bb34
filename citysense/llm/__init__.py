"""Operations for preparing training text and searching embeddings at corpus scale."""
