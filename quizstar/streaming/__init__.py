"""Structured Streaming jobs over the quiz-attempt feed."""
