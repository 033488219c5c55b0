"""Text corpus preprocessing for language model training.

| Module | Description |
|---|---|
| `warc` | Builds metadata and plain-text records from archived responses |
| `url_filter` | Filters URLs using rules and a Bloom filter cascade |
| `main_text` | Extracts article text by comparing each page with its nearest neighbour |
| `quality` | Filters out texts whose character and word distributions diverge from their language |
| `language_model` | Scores texts by online mixing of hashed-context bit predictors |
| `periodic` | Detects and collapses periodic word repetitions using Lyndon roots |
| `toxicity` | Trains and applies a bidirectional recurrent classifier |
| `simhash` | Clusters near-duplicates with a self-join on a trie of their fingerprints |
| `repeats` | Removes duplicate passages using a sparse suffix array |
| `decontamination` | Detects and removes benchmark passages |
| `pii` | Detects and redacts PII, including obfuscated forms |
| `prefix_trie` | Merges conversations with a shared prefix by iteratively removing their last turns |
| `packing` | Packs tokenized documents into sequences using best-fit bin packing |

`queries` runs each operator on a directory of tables. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
