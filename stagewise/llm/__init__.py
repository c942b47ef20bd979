"""Operators that prepare text corpora for language-model training.

``text_measures``, ``quality_rules``, ``pair_ranking``: how good a text is.
``exact_dedup``, ``near_dedup``, ``simhash``, ``components``: copies and near copies.
``word_runs``: passages that repeat the same words over and over.
``spelling``: rare words and the frequent ones they are variants of.
``chunk_tokens``, ``prefix_tokens``, ``packing``: token counts and sequences.
``source_mixing``: how much of every source to train on.
``host_trust``: which web pages to keep by their address.
``credential_links``: secrets in texts.
``interpolated_lm``: how likely a text is.

``jobs`` holds one function per job over a table folder.
"""
