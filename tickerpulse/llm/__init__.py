"""Corpus preparation for language-model training: quality rules, secret
scans, near-duplicate and repeated-passage removal, benchmark
decontamination, language and toxicity scores, page text extraction and
sequence packing."""
