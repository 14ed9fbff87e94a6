"""Operators for preparing language-model training data.

Each module holds one operator as functions over DataFrames; ``queries`` runs them on
the corpus tables. Python functions defined here travel to tasks by value, so executors
need numpy, pyarrow and the codec libraries but not this package.
"""

from quizstar.session import ship_code_by_value

ship_code_by_value()
