"""Text corpus preprocessing for language model training.

The operators take DataFrames and follow the same conventions:

- Documents have ``doc_id`` and ``text`` columns. Null text is treated as an empty string.
- Texts are processed in full, without truncation.
- Operators named ``with_...`` preserve the input rows and columns. An added column replaces any existing
  column of the same name, and no other column names are reserved.

``queries`` applies the operators to source tables. Nothing outside this subpackage depends on it.
"""
