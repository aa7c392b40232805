"""Structured Streaming jobs over landed daily files.

Every job reads a landing folder as a file stream with a declared schema, keeps its
progress in a checkpoint folder, and runs with an ``availableNow`` trigger: it processes
whatever has landed, in micro-batches, and stops. Started again with the same
checkpoint it resumes where it stopped; sinks are either Spark's transactional file
sink or per-batch folders overwritten on replay, so no row is lost or written twice.
"""
