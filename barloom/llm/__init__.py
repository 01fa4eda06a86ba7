"""Text preprocessing for language models: deduplication, filtering, scoring and tokenisation of a document corpus.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Null text is treated as an empty string.
"""

from barloom import errors
from barloom.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
register_pickle_by_value(errors.__name__)
