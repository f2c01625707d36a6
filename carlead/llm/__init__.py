"""Training-data operators: cleaning, de-duplicating, mixing and tokenizing text corpora."""
