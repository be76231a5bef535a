"""Incremental jobs built on Structured Streaming.

Each job processes the files that arrived since its last run, updates a stored table and exits;
schedule it as often as the table needs refreshing. The checkpoint is stored in the job's `output`
folder, so rerunning with the same output resumes from it. No job uses a watermark: late data is never
dropped, and results don't depend on arrival order, batching or restarts.
"""
