"""Structured Streaming jobs over message topics: copy, score, publish,
quarantine and per-micro-batch reports. Every query keeps a checkpoint, so a
restart resumes where the last committed micro-batch ended."""
