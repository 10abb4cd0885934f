"""Operators that prepare text for language-model training: near-duplicate
grouping, decontamination, quality and license checks, mixing, chat rendering,
URL filters and pseudonyms.  Each module holds one operator and its job."""
