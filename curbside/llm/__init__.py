"""Text corpus operators: deduplication, decontamination, tokenisation, labelling and packing."""
