"""Structured Streaming forms of the jobs.

Each stream writes every micro-batch into its own ``batch_id=N`` folder with
overwrite, so a retried batch replaces its own output and never adds to it;
progress is kept in a checkpoint folder, so a stopped stream resumes where it
left off.  The batch operators do the work inside ``foreachBatch``.
"""
