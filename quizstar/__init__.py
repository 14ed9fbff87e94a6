"""quizstar: a Spark-native dimensional warehouse for an online-learning platform.

Source extracts (students, courses, quizzes, attempts, ...) are loaded into a star
schema with Type 1 dimensions, a Type 2 course dimension, a generated calendar and a
point-in-time quiz-attempt fact; reports, data checks, streaming jobs and models
run over the result. Everything is expressed with DataFrame operations so Catalyst
plans the scans, joins and aggregations.
"""

__version__ = "0.1.0"
