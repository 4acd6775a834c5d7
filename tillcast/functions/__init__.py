"""Expressions shared by all jobs: wall-clock time, exact arithmetic and business rules.

Expressions used repeatedly in wide plans are SQL strings rather than `Column`s. Every `Column` operator is a
JVM call, so building a snapshot that way would add seconds to each refresh before execution starts.
"""
