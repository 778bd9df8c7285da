"""Prepare a text corpus for language-model training.

| Module | What it does |
| --- | --- |
| ``url_filter`` | Allows or blocks pages by a list of URL rules |
| ``html_text`` | Extracts the article text from a web page |
| ``quality``, ``toxicity`` | Score documents with models trained on labeled data |
| ``language_model`` | Scores documents with a language model trained on the rest of the corpus |
| ``near_duplicates`` | Clusters near-duplicate documents by word shingle overlap |
| ``decontamination`` | Detects passages that overlap with benchmark items |
| ``mixing`` | Upsamples and downsamples documents to match each source's target share of words |
| ``sharding`` | Shuffles rows into shards of equal size |
| ``top_k`` | Finds the top-k inner products for each query vector |
| ``queries`` | Exposes the above as predefined queries over a folder of Parquet tables |
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only NumPy, pandas and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
