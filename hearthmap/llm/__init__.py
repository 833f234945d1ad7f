"""Text preparation for language model training: cleaning, deduplication, tokenisation, archiving, search and scoring.

Unless an operator documents otherwise, these conventions apply to a documents table:

* It has an integer ``doc_id`` and a string ``text``. Other columns may have any names. Reports ignore them, and the
  ``drop_...`` filters pass them through unchanged.
* A null text is treated as an empty string. Texts are never truncated, regardless of length.
* A report has one row per input row, so empty input produces an empty report. A row with a null or duplicate
  ``doc_id`` gets the result for its own text.
"""

from hearthmap.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
