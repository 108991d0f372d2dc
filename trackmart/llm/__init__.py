"""Text preprocessing for language-model training: cleaning, mixing, tokenisation and search."""
