"""Operations for preparing language-model training data: scoring, de-duplication, search and packing."""
