"""Prepare text and embeddings for training language models.

=========================  ====================================================================
``html_extraction``        main content extraction using composite text density
``language_id``            language identification (hashed subword embeddings) with rejection
``secret_scan``            credential detection using patterns and randomness tests
``quality_rules``          outlier detection per language and source using robust covariance
``near_dedup``             near-duplicate document detection using a MinHash LSH forest
``substring_dedup``        paragraph and passage deduplication using MinHash banding
``embedding_dedup``        near-duplicate vector detection within spherical k-means clusters
``neighbours``             nearest neighbour search using a permutation index
``token_counts``           exact token counts, with chunking for very large documents
``mixing``                 temperature-weighted source sampling using block permutations
``packing``                fixed-capacity token sequence packing using best-two-fit
``fill_in_middle``         fill-in-the-middle transformation, splitting texts with a skip list
``prefix_trie``            shared conversation prefix detection using perfect hashing
=========================  ====================================================================

``queries`` applies these modules to a directory of standard tables. Nothing else in the library
depends on this package.
"""
