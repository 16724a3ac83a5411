"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenisation.

Every operator takes a DataFrame with `doc_id` and `text` and processes each text in full. Unless documented
otherwise, null text is treated as empty, a null or duplicate `doc_id` is passed through, each input row produces
one output row, other columns are ignored regardless of name, and empty input produces an empty result.
"""
