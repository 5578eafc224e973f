"""Training-corpus operators: filtering, deduplication, decontamination, formatting, mixing."""
