"""Text corpus preparation for language-model training: extract, filter, deduplicate, score, mix and shard.

Each operator takes DataFrames and column names, and returns a DataFrame.
``queries`` applies them to the corpus tables. Nothing else in the library depends on this package.
"""

from tallyhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)
