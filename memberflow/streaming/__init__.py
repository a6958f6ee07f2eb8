"""Structured Streaming forms of the jobs: each micro-batch is folded into
versioned snapshots, so a restart from the checkpoint neither loses nor
applies twice any row."""
