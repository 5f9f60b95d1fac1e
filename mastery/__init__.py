"""Learner mastery analytics on Apache Spark.

Turns logs of answer attempts (vocabulary, spelling, math) into per-learner
mastery statistics and keeps keyed insight tables current, by batch merges or
Structured Streaming. See the README for the jobs and how to run them.
"""
