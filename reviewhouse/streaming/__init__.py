"""Structured Streaming versions of the daily jobs: the same plans, run continuously as data lands.

Progress and operator state live in a checkpoint folder, so a stopped query resumes where it
left off. Appending jobs use the file sink, whose commit log makes each micro-batch land exactly
once. Aggregating jobs emit the groups a micro-batch changed into an append-only change table
(one folder per batch id, overwritten on replay) and the current result is the latest row per key.
"""
