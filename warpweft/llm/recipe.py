"""Configuration shared by the table queries and the corpus pipeline."""

# File names relative to ``TOKENIZER_DIR``.
COUNTING_TOKENIZER = "piece_bpe_32k.model"
OUTPUT_TOKENIZER = "byte_bpe_50k.json"

CONTEXT_TOKENS = 4096

# End-of-document token id, appended to each document in the token files.
END_ID = 0

# Weights are cycled over the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)
