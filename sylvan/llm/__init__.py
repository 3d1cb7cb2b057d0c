"""Preparing training text for language models at corpus scale.

Each module is one operator on plain DataFrames; ``sylvan.llm.queries`` applies
them to a folder of tables.  Nothing else in the library imports this package.

* ``quality``      rule-ensemble quality scores learnt from labelled documents
* ``exact_dedup``  exact copies through an extendible-hash index
* ``simhash``      near copies by fingerprint, found through Golay-code keys
* ``substrings``   long word passages that occur more than once
* ``mixing``       mixing sources to target weights by hash thresholds
* ``packing``      packing token ids into training sequences
* ``warc``         writing web archives with revisit records, and reading them
* ``toolchat``     linking tool calls with their results in conversations
* ``secrets``      finding credentials with a random forest against lookalikes
* ``search``       exact top-k inner-product search
* ``collocations`` phrases whose words occur together more often than apart
* ``minhash``      near copies by the similarity of their word shingles
* ``spelling``     words grouped with their spelling variants
"""
