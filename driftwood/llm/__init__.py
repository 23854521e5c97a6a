"""Operators that prepare large text and web collections for training language models.

Each module is one operator on DataFrames with an interface of its own:

* ``quality``     - keep documents by a weakly supervised quality probability.
* ``simhash``     - group near-duplicate documents by close fingerprints.
* ``repeats``     - remove long byte strings that occur more than once.
* ``secrets``     - find and redact credentials, scanning each content once.
* ``language``    - identify languages with a small recurrent network.
* ``winnowing``   - position-keeping document fingerprints.
* ``templates``   - extract the main text of web pages.
* ``web_archive`` - write pages to ZIP-packaged WARC files and read records in place.
* ``mixing``      - mix sources to target weights.
* ``packing``     - pack documents into fixed-length token sequences.
* ``chat``        - format conversations with any template, and find what to train on.
* ``vector_codes`` - compress vectors to a few bytes.
* ``lexical_search`` - rank all documents for a set of queries by shared words.

``queries`` applies them to whole tables in a folder of Parquet files.
"""
