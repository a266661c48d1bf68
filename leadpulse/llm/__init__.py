"""Operators that prepare text for language-model training.

Each module holds one operator with its own general interface, and the job
that runs it over the landed tables:

* ``token_counts``    word-piece lengths by a longest-match automaton
* ``sentence_pieces`` encoding to and decoding from a sentence-piece vocabulary
* ``packing``         documents into fixed training windows
* ``toxicity``        character n-gram classifier
* ``simhash``         near-duplicate documents by SimHash fingerprints
* ``vectors``         near-duplicate embeddings by lattice hashing
* ``line_templates``  lines that recur across documents
* ``fingerprints``    paragraph sketches that tell how far two texts differ
* ``secrets``         credentials in text
* ``sharding``        even shards that keep equal texts together
* ``neighbours``      nearest embeddings by collision counting
* ``prefix_trie``     what conversations have in common from their beginning on
* ``manifest``        hash tree over all documents, with a proof for each
"""
