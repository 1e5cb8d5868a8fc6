"""The 21 questions of the business report.

Each question returns rows of ``id`` (the question number) and ``response`` (a string). The questions run on
the raw source tables: unlike in the other analyses, rows are not deduplicated.
"""
